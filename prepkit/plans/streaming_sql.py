"""Reference SQL (DuckDB dialect): the batch answers the streaming jobs converge to."""

from prepkit.plans.cleaning_sql import LOWERCASE_PRED, RAW_ROWS_CTE, TITLE_CASE_EXPR

STREAM_DEDUPLICATE_RECORDS_SQL = "WITH " + RAW_ROWS_CTE + " SELECT DISTINCT * FROM raw"

STREAM_QUALITY_COUNTS_BY_DAY_SQL = "WITH " + RAW_ROWS_CTE + """
SELECT CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE Age IS NULL)::BIGINT AS missing_age,
       count(*) FILTER (WHERE Department IS NULL)::BIGINT AS missing_department,
       count(*) FILTER (WHERE YearsExperience IS NULL)::BIGINT AS missing_experience,
       count(*) FILTER (WHERE MonthlySalary IS NULL)::BIGINT AS missing_salary,
       count(*) FILTER (WHERE """ + LOWERCASE_PRED.format(c="City") + """)::BIGINT AS lowercase_city
FROM raw GROUP BY 1"""

STREAM_DEPARTMENT_SUMMARY_SQL = "WITH " + RAW_ROWS_CTE + """
SELECT Department, count(*)::BIGINT AS rows, count(MonthlySalary)::BIGINT AS salary_rows,
       avg(MonthlySalary) AS mean_salary,
       avg(CASE WHEN Attrition = 'Yes' THEN 1.0e0 ELSE 0.0e0 END) AS attrition_rate
FROM raw GROUP BY Department"""

STREAM_ATTRITION_BY_CITY_SQL = "WITH " + RAW_ROWS_CTE + """
SELECT """ + TITLE_CASE_EXPR.format(c="City") + """ AS City, count(*)::BIGINT AS rows,
       avg(CASE WHEN Attrition = 'Yes' THEN 1.0e0 ELSE 0.0e0 END) AS attrition_rate
FROM raw GROUP BY 1"""
