"""Reference SQL (DuckDB dialect) stating what the preparation jobs return."""

from prepkit.plans.cleaning_sql import CLEAN_ROWS_CTE

# Category lists and min-max ranges of the clean rows.
PREPARED_CTE = CLEAN_ROWS_CTE + """,
cats AS (
  SELECT (SELECT list(DISTINCT Department ORDER BY Department) FROM clean) AS depts,
         (SELECT list(DISTINCT City ORDER BY City) FROM clean) AS cities,
         (SELECT list(DISTINCT Gender ORDER BY Gender) FROM clean) AS genders,
         (SELECT list(DISTINCT Attrition ORDER BY Attrition) FROM clean) AS attritions
),
ranges AS (
  SELECT min(Age) AS a0, max(Age) AS a1, min(YearsExperience) AS e0, max(YearsExperience) AS e1,
         min(MonthlySalary) AS s0, max(MonthlySalary) AS s1,
         min(PerformanceScore)::DOUBLE AS p0, max(PerformanceScore)::DOUBLE AS p1
  FROM clean
),
encoded AS (
  SELECT c.*, (list_position(genders, Gender) - 1)::INTEGER AS g_code,
         (list_position(attritions, Attrition) - 1)::INTEGER AS a_code
  FROM clean c, cats
)"""


def _indicators(col: str, keys: str) -> str:
    return (f"map_from_entries(list_transform({keys}, lambda k: "
            f"{{'key': k, 'value': ({col} IS NOT DISTINCT FROM k)::INTEGER}}))")


def _scaled(col: str, lo: str, hi: str) -> str:
    return f"(({col})::DOUBLE - {lo}) / CASE WHEN {hi} = {lo} THEN 1.0e0 ELSE {hi} - {lo} END"


PREPARE_SCALED_EMPLOYEES_SQL = "WITH " + PREPARED_CTE + f"""
SELECT EmployeeID, extracted_at, {_scaled('Age', 'a0', 'a1')} AS Age, g_code AS Gender,
       {_scaled('YearsExperience', 'e0', 'e1')} AS YearsExperience,
       {_scaled('MonthlySalary', 's0', 's1')} AS MonthlySalary,
       {_scaled('PerformanceScore', 'p0', 'p1')} AS PerformanceScore, a_code AS Attrition,
       {_indicators('Department', 'depts')} AS Dept_indicators,
       {_indicators('City', 'cities')} AS City_indicators
FROM encoded, cats, ranges"""

PREPARE_MODEL_READY_EMPLOYEES_SQL = "WITH " + PREPARED_CTE + f"""
SELECT EmployeeID, extracted_at, Age, g_code AS Gender, YearsExperience, MonthlySalary,
       PerformanceScore, a_code AS Attrition,
       {_indicators('Department', 'depts[2:]')} AS Dept_indicators,
       {_indicators('City', 'cities[2:]')} AS City_indicators
FROM encoded, cats"""

SELECT_FEATURES_SQL = "WITH " + PREPARED_CTE + f"""
SELECT Age, g_code AS Gender, YearsExperience, MonthlySalary, PerformanceScore, a_code AS Attrition,
       {_indicators('Department', 'depts[2:]')} AS Dept_indicators,
       {_indicators('City', 'cities[2:]')} AS City_indicators
FROM encoded, cats"""

ASSEMBLE_FEATURES_SQL = "WITH " + PREPARED_CTE + """
SELECT EmployeeID, extracted_at, a_code AS label,
       [Age, g_code::DOUBLE, YearsExperience, MonthlySalary, PerformanceScore::DOUBLE]
         || list_transform(depts[2:], lambda k: (Department = k)::INTEGER::DOUBLE)
         || list_transform(cities[2:], lambda k: (City = k)::INTEGER::DOUBLE) AS features,
       ['Age', 'Gender', 'YearsExperience', 'MonthlySalary', 'PerformanceScore']
         || list_transform(depts[2:], lambda k: 'Dept_' || k)
         || list_transform(cities[2:], lambda k: 'City_' || k) AS feature_names
FROM encoded, cats"""

LABEL_ENCODE_SQL = "WITH " + PREPARED_CTE + """
SELECT EmployeeID, extracted_at, g_code AS Gender, a_code AS Attrition FROM encoded"""

LABEL_MAPPING_SQL = "WITH " + CLEAN_ROWS_CTE + """
SELECT 'Gender' AS column, v AS value, (row_number() OVER (ORDER BY v) - 1)::INTEGER AS code
FROM (SELECT DISTINCT Gender AS v FROM clean)
UNION ALL
SELECT 'Attrition', v, (row_number() OVER (ORDER BY v) - 1)::INTEGER FROM (SELECT DISTINCT Attrition AS v FROM clean)
UNION ALL
SELECT 'Department', v, (row_number() OVER (ORDER BY v) - 1)::INTEGER FROM (SELECT DISTINCT Department AS v FROM clean)
UNION ALL
SELECT 'City', v, (row_number() OVER (ORDER BY v) - 1)::INTEGER FROM (SELECT DISTINCT City AS v FROM clean)"""

_ONE_HOT_CTE = CLEAN_ROWS_CTE + """,
ncats AS (
  SELECT (SELECT list(DISTINCT Department ORDER BY Department) FILTER (WHERE Department IS NOT NULL)
          FROM normalized) AS depts,
         (SELECT list(DISTINCT City ORDER BY City) FILTER (WHERE City IS NOT NULL) FROM normalized) AS cities
)"""

ONE_HOT_ENCODE_SQL = "WITH " + _ONE_HOT_CTE + f"""
SELECT EmployeeID, extracted_at, {_indicators('Department', 'depts')} AS Dept_indicators,
       {_indicators('City', 'cities')} AS City_indicators
FROM normalized, ncats"""

ONE_HOT_DROP_FIRST_SQL = "WITH " + _ONE_HOT_CTE + f"""
SELECT EmployeeID, extracted_at, {_indicators('Department', 'depts[2:]')} AS Dept_indicators,
       {_indicators('City', 'cities[2:]')} AS City_indicators
FROM normalized, ncats"""

MINMAX_SCALE_SQL = "WITH " + PREPARED_CTE + f"""
SELECT EmployeeID, extracted_at, {_scaled('Age', 'a0', 'a1')} AS Age,
       {_scaled('YearsExperience', 'e0', 'e1')} AS YearsExperience,
       {_scaled('MonthlySalary', 's0', 's1')} AS MonthlySalary,
       {_scaled('PerformanceScore', 'p0', 'p1')} AS PerformanceScore
FROM clean, ranges"""

MINMAX_SCALE_FIT_ON_TRAIN_SQL = "WITH " + CLEAN_ROWS_CTE + f""",
flagged AS (
  SELECT c.*, c.EmployeeID IN (SELECT EmployeeID FROM classifier_scores) AS is_test FROM clean c
),
tr AS (
  SELECT min(Age) AS a0, max(Age) AS a1, min(YearsExperience) AS e0, max(YearsExperience) AS e1,
         min(MonthlySalary) AS s0, max(MonthlySalary) AS s1,
         min(PerformanceScore)::DOUBLE AS p0, max(PerformanceScore)::DOUBLE AS p1
  FROM flagged WHERE NOT is_test
)
SELECT EmployeeID, extracted_at, is_test, {_scaled('Age', 'a0', 'a1')} AS Age,
       {_scaled('YearsExperience', 'e0', 'e1')} AS YearsExperience,
       {_scaled('MonthlySalary', 's0', 's1')} AS MonthlySalary,
       {_scaled('PerformanceScore', 'p0', 'p1')} AS PerformanceScore
FROM flagged, tr"""

PREVIEW_ROWS_SQL = "WITH " + PREPARED_CTE + f""",
scaled AS (
  SELECT EmployeeID, extracted_at, {_scaled('Age', 'a0', 'a1')} AS Age, g_code AS Gender,
         {_scaled('YearsExperience', 'e0', 'e1')} AS YearsExperience,
         {_scaled('MonthlySalary', 's0', 's1')} AS MonthlySalary,
         {_scaled('PerformanceScore', 'p0', 'p1')} AS PerformanceScore, a_code AS Attrition
  FROM encoded, ranges
)
SELECT row_number() OVER (ORDER BY EmployeeID, extracted_at, Age, Gender, YearsExperience,
                                   MonthlySalary, PerformanceScore, Attrition)::INTEGER AS position,
       EmployeeID, extracted_at, round(Age, 3) AS Age, Gender, round(YearsExperience, 3) AS YearsExperience,
       round(MonthlySalary, 3) AS MonthlySalary, round(PerformanceScore, 3) AS PerformanceScore, Attrition
FROM scaled
ORDER BY EmployeeID, extracted_at, Age, Gender, YearsExperience, MonthlySalary, PerformanceScore, Attrition
LIMIT 5"""
