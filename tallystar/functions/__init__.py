"""Column expressions for money, flags, time, accounts and risk signals. All run in the JVM."""
