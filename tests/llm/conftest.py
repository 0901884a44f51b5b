import pytest

from tallystar.session import scoped_settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def plans(monkeypatch, spark, capsys):
    """Return a function that gets the physical plans of all writes so far and a given DataFrame."""
    df_class, written_dfs = type(spark.range(0)), []
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: written_dfs.append(df) or get_writer(df))
    )

    def capture_plans(result) -> str:
        capsys.readouterr()
        for df in [*written_dfs, result]:
            df.explain()
        return capsys.readouterr().out

    return capture_plans
