"""Reference SQL (DuckDB dialect) stating what the cleaning jobs return.

The tables are expected as views named after them.  Tests compare each job
with its statement; doubles are compared after rounding.
"""

# Raw rows: NaN turned into NULL.
RAW_ROWS_CTE = """
raw AS (
  SELECT EmployeeID,
         CASE WHEN isnan(Age) THEN NULL ELSE Age END AS Age,
         Gender, Department, City,
         CASE WHEN isnan(YearsExperience) THEN NULL ELSE YearsExperience END AS YearsExperience,
         CASE WHEN isnan(MonthlySalary) THEN NULL ELSE MonthlySalary END AS MonthlySalary,
         PerformanceScore, Attrition, extracted_at
  FROM employee_records
)"""

# Strip Unicode white space, then upper-case the first letter of each run of
# letters and lower-case the others.
TITLE_CASE_EXPR = """
CASE WHEN {c} IS NULL THEN NULL ELSE array_to_string(list_transform(
  range(1, length(regexp_replace({c}, '^[\\s\\p{{Z}}\\x{{85}}]+|[\\s\\p{{Z}}\\x{{85}}]+$', '', 'g')) + 1),
  lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substring(regexp_replace({c}, '^[\\s\\p{{Z}}\\x{{85}}]+|[\\s\\p{{Z}}\\x{{85}}]+$', '', 'g'), i - 1, 1), '^\\p{{L}}$')
            THEN upper(substring(regexp_replace({c}, '^[\\s\\p{{Z}}\\x{{85}}]+|[\\s\\p{{Z}}\\x{{85}}]+$', '', 'g'), i, 1))
            ELSE lower(substring(regexp_replace({c}, '^[\\s\\p{{Z}}\\x{{85}}]+|[\\s\\p{{Z}}\\x{{85}}]+$', '', 'g'), i, 1)) END), '') END"""

LOWERCASE_PRED = "(regexp_matches({c}, '\\p{{Ll}}') AND NOT regexp_matches({c}, '[\\p{{Lu}}\\p{{Lt}}]'))"

CLEAN_ROWS_CTE = RAW_ROWS_CTE + """,
dedup AS (SELECT DISTINCT * FROM raw),
fills AS (
  SELECT median(Age) AS m_age, median(YearsExperience) AS m_exp, median(MonthlySalary) AS m_sal,
         (SELECT Department FROM dedup WHERE Department IS NOT NULL
          GROUP BY Department ORDER BY count(*) DESC, Department LIMIT 1) AS m_dept
  FROM dedup
),
normalized AS (
  SELECT EmployeeID, Age, Gender, Department, """ + TITLE_CASE_EXPR.format(c="City") + """ AS City,
         YearsExperience, MonthlySalary, PerformanceScore, Attrition, extracted_at
  FROM dedup
),
imputed AS (
  SELECT EmployeeID, coalesce(Age, m_age) AS Age, Gender,
         coalesce(Department, m_dept) AS Department, City,
         coalesce(YearsExperience, m_exp) AS YearsExperience,
         coalesce(MonthlySalary, m_sal) AS MonthlySalary,
         PerformanceScore, Attrition, extracted_at
  FROM normalized, fills
),
fences AS (
  SELECT q1, q3, q1 - 1.5e0 * (q3 - q1) AS lower, q3 + 1.5e0 * (q3 - q1) AS upper FROM (
    SELECT quantile_cont(MonthlySalary, 0.25e0) AS q1, quantile_cont(MonthlySalary, 0.75e0) AS q3
    FROM imputed)
),
clean AS (
  SELECT EmployeeID, Age, Gender, Department, City, YearsExperience,
         CASE WHEN MonthlySalary < lower THEN lower WHEN MonthlySalary > upper THEN upper
              ELSE MonthlySalary END AS MonthlySalary,
         PerformanceScore, Attrition, extracted_at
  FROM imputed, fences
)"""

READ_EMPLOYEE_RECORDS_SQL = "WITH " + RAW_ROWS_CTE + " SELECT * FROM raw"

CLEAN_EMPLOYEE_RECORDS_SQL = "WITH " + CLEAN_ROWS_CTE + " SELECT * FROM clean"

DEPARTMENT_SUMMARY_SQL = "WITH " + CLEAN_ROWS_CTE + """
SELECT Department, count(*)::BIGINT AS employees, avg(MonthlySalary) AS mean_salary,
       avg(CASE WHEN Attrition = 'Yes' THEN 1.0e0 ELSE 0.0e0 END) AS attrition_rate
FROM clean GROUP BY Department"""

ATTRITION_BY_CITY_SQL = "WITH " + CLEAN_ROWS_CTE + """
SELECT City, count(*)::BIGINT AS employees,
       avg(CASE WHEN Attrition = 'Yes' THEN 1.0e0 ELSE 0.0e0 END) AS attrition_rate,
       avg(MonthlySalary) AS mean_salary
FROM clean GROUP BY City"""

DEDUPLICATE_ROWS_SQL = "WITH " + RAW_ROWS_CTE + " SELECT DISTINCT * FROM raw"

NORMALIZE_CITY_TEXT_SQL = "WITH " + RAW_ROWS_CTE + """
SELECT EmployeeID, Age, Gender, Department, """ + TITLE_CASE_EXPR.format(c="City") + """ AS City,
       YearsExperience, MonthlySalary, PerformanceScore, Attrition, extracted_at
FROM raw"""

IMPUTE_MEDIAN_SQL = "WITH " + CLEAN_ROWS_CTE + """
SELECT 'Age' AS column, median(Age) AS fill_value, count(*) FILTER (WHERE Age IS NULL)::BIGINT AS filled FROM dedup
UNION ALL
SELECT 'YearsExperience', median(YearsExperience), count(*) FILTER (WHERE YearsExperience IS NULL)::BIGINT FROM dedup
UNION ALL
SELECT 'MonthlySalary', median(MonthlySalary), count(*) FILTER (WHERE MonthlySalary IS NULL)::BIGINT FROM dedup"""

IMPUTE_MODE_SQL = "WITH " + CLEAN_ROWS_CTE + """
SELECT 'Department' AS column, (SELECT m_dept FROM fills) AS fill_value,
       count(*) FILTER (WHERE Department IS NULL)::BIGINT AS filled FROM dedup"""

IQR_FENCES_SQL = "WITH " + CLEAN_ROWS_CTE + """
SELECT q1, q3, q3 - q1 AS iqr, lower, upper,
       (SELECT count(*) FROM imputed WHERE MonthlySalary < lower)::BIGINT AS outliers_low,
       (SELECT count(*) FROM imputed WHERE MonthlySalary > upper)::BIGINT AS outliers_high
FROM fences"""

CAP_OUTLIERS_SQL = "WITH " + CLEAN_ROWS_CTE + """
SELECT EmployeeID, extracted_at, MonthlySalary AS salary_before,
       CASE WHEN MonthlySalary < lower THEN lower WHEN MonthlySalary > upper THEN upper
            ELSE MonthlySalary END AS MonthlySalary
FROM imputed, fences"""

SALARY_OUTLIERS_BY_DEPARTMENT_SQL = "WITH " + CLEAN_ROWS_CTE + """
SELECT Department, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE MonthlySalary < lower)::BIGINT AS below,
       count(*) FILTER (WHERE MonthlySalary > upper)::BIGINT AS above,
       (count(*) FILTER (WHERE MonthlySalary < lower) + count(*) FILTER (WHERE MonthlySalary > upper))::DOUBLE
         / count(*) AS share
FROM imputed, fences GROUP BY Department"""

DEPARTMENT_OFFSET_LOOKUP_SQL = "WITH " + CLEAN_ROWS_CTE + """
SELECT c.EmployeeID, c.extracted_at, c.Department, o.salary_offset
FROM clean c JOIN department_offsets o ON c.Department = o.Department"""

TOP_K_SQL = "WITH " + CLEAN_ROWS_CTE + """
SELECT row_number() OVER (ORDER BY MonthlySalary DESC, EmployeeID, extracted_at)::INTEGER AS rank,
       EmployeeID, extracted_at, Department, City, MonthlySalary
FROM clean ORDER BY MonthlySalary DESC, EmployeeID, extracted_at LIMIT 10"""

FILTER_MISSING_SQL = "WITH " + RAW_ROWS_CTE + " SELECT * FROM raw WHERE Age IS NULL"

FILTER_LOWERCASE_SQL = "WITH " + RAW_ROWS_CTE + " SELECT * FROM raw WHERE " + LOWERCASE_PRED.format(c="City")

FLAG_OUTLIERS_SQL = "WITH " + RAW_ROWS_CTE + """,
f AS (SELECT quantile_cont(MonthlySalary, 0.25e0) AS q1, quantile_cont(MonthlySalary, 0.75e0) AS q3 FROM raw)
SELECT EmployeeID, extracted_at, MonthlySalary,
       coalesce(MonthlySalary < q1 - 1.5e0 * (q3 - q1) OR MonthlySalary > q3 + 1.5e0 * (q3 - q1), false) AS is_outlier
FROM raw, f"""

APPEND_ROWS_SQL = READ_EMPLOYEE_RECORDS_SQL

DISTINCT_CITY_SPELLINGS_SQL = "WITH " + RAW_ROWS_CTE + """,
dedup AS (SELECT DISTINCT * FROM raw)
SELECT City AS raw_city, """ + TITLE_CASE_EXPR.format(c="City") + """ AS clean_city, count(*)::BIGINT AS rows
FROM dedup GROUP BY City"""

_NEWEST = "(max({{'at': extracted_at, 'value': {c}}}) FILTER (WHERE {c} IS NOT NULL)).value AS {c}"

CURRENT_EMPLOYEE_TABLE_SQL = "WITH " + RAW_ROWS_CTE + """,
named AS (SELECT * REPLACE (""" + TITLE_CASE_EXPR.format(c="City") + """ AS City) FROM raw)
SELECT EmployeeID, """ + ", ".join(_NEWEST.format(c=c) for c in (
    "Age", "Gender", "Department", "City", "YearsExperience", "MonthlySalary", "PerformanceScore", "Attrition")) + """,
       max(extracted_at) AS extracted_at
FROM named GROUP BY EmployeeID"""

QUARANTINE_INVALID_RECORDS_SQL = "WITH " + RAW_ROWS_CTE + """,
checked AS (
  SELECT *, list_filter([
    CASE WHEN Age NOT BETWEEN 21 AND 59 OR Age <> floor(Age) THEN 'Age' END,
    CASE WHEN Gender NOT IN ('Female', 'Male') THEN 'Gender' END,
    CASE WHEN Department NOT IN (SELECT Department FROM department_offsets) THEN 'Department' END,
    CASE WHEN YearsExperience NOT BETWEEN 0 AND 35 OR YearsExperience <> floor(YearsExperience) THEN 'YearsExperience' END,
    CASE WHEN MonthlySalary < 20000 THEN 'MonthlySalary' END,
    CASE WHEN PerformanceScore NOT BETWEEN 1 AND 5 THEN 'PerformanceScore' END,
    CASE WHEN Attrition NOT IN ('No', 'Yes') THEN 'Attrition' END], lambda v: v IS NOT NULL) AS violations
  FROM raw)
SELECT * FROM checked WHERE len(violations) > 0"""
