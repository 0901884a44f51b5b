WITH hours AS (
    SELECT step::INT AS step_number, TIMESTAMP '2024-01-01' + to_hours(step - 1) AS moment
    FROM (
        SELECT unnest(generate_series(
            floor((min(step) - 1) / 24)::BIGINT * 24 + 1,
            floor((max(step) - 1) / 24)::BIGINT * 24 + 24
        )) AS step
        FROM ledger
    )
)
SELECT strftime(moment, '%Y%m%d%H')::BIGINT AS date_key, step_number, moment AS calendar_datetime,
    moment::DATE AS calendar_date, hour(moment) AS hour_of_day, day(moment) AS day_of_month,
    moment::DATE - DATE '2023-12-31' AS simulation_day, isodow(moment) AS day_of_week,
    dayname(moment) AS day_name, week(moment) AS week_of_year, month(moment) AS month_number,
    monthname(moment) AS month_name, quarter(moment) AS quarter_number, year(moment) AS year_number,
    isodow(moment) > 5 AS is_weekend,
    isodow(moment) <= 5 AND hour(moment) BETWEEN 9 AND 16 AS is_business_hour,
    ['NIGHT', 'MORNING', 'AFTERNOON', 'EVENING'][hour(moment) // 6 + 1] AS day_part,
    true AS is_simulated_calendar
FROM hours ANTI JOIN dim_date USING (step_number)
