"""Reference SQL (DuckDB dialect) stating what the profiling jobs return."""

from prepkit.plans.cleaning_sql import CLEAN_ROWS_CTE, LOWERCASE_PRED, RAW_ROWS_CTE

_COLS = ["EmployeeID", "Age", "Gender", "Department", "City", "YearsExperience", "MonthlySalary",
         "PerformanceScore", "Attrition", "extracted_at"]
_NUM = ["Age", "YearsExperience", "MonthlySalary", "PerformanceScore"]

PROFILE_RAW_EMPLOYEES_SQL = "WITH " + RAW_ROWS_CTE + """
SELECT 'rows' AS metric, 'table' AS subject, count(*)::BIGINT AS value FROM raw
UNION ALL SELECT 'columns', 'table', 10::BIGINT
UNION ALL SELECT 'duplicate_rows', 'table', ((SELECT count(*) FROM raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw)))::BIGINT
""" + "".join(f"UNION ALL SELECT 'missing', '{c}', count(*) FILTER (WHERE {c} IS NULL)::BIGINT FROM raw\n"
              for c in _COLS) + """UNION ALL SELECT 'lowercase_city', 'City', count(*) FILTER (WHERE """ + \
    LOWERCASE_PRED.format(c="City") + """)::BIGINT FROM raw"""

MISSING_COUNTS_SQL = "WITH " + RAW_ROWS_CTE + """,
m AS (""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS missing, count(*) AS n FROM raw"
    for c in _COLS) + """)
SELECT "column", missing, CASE WHEN n = 0 THEN NULL ELSE missing / n END AS share,
       row_number() OVER (ORDER BY missing DESC, "column")::INTEGER AS rank
FROM m"""

DUPLICATE_COUNT_SQL = "WITH " + RAW_ROWS_CTE + """,
d AS (SELECT DISTINCT * FROM raw)
SELECT (SELECT count(*) FROM raw)::BIGINT AS rows, (SELECT count(*) FROM d)::BIGINT AS distinct_rows,
       ((SELECT count(*) FROM raw) - (SELECT count(*) FROM d))::BIGINT AS duplicate_rows,
       (SELECT count(*) FROM (SELECT EmployeeID FROM d GROUP BY EmployeeID HAVING count(*) > 1))::BIGINT
         AS repeated_ids"""

VALUE_COUNTS_SQL = """
SELECT Department, count(*)::BIGINT AS count,
       row_number() OVER (ORDER BY count(*) DESC, Department)::INTEGER AS rank
FROM employee_records WHERE Department IS NOT NULL GROUP BY Department"""

CLASS_BALANCE_SQL = "WITH " + CLEAN_ROWS_CTE + """,
c AS (SELECT Attrition, count(*) AS n FROM clean GROUP BY Attrition),
p AS (SELECT Attrition, n, round(100.0e0 * n / sum(n) OVER (), 1) AS percent FROM c)
SELECT Attrition, (row_number() OVER (ORDER BY Attrition) - 1)::INTEGER AS code, n::BIGINT AS count,
       percent, max(percent) OVER () AS baseline_accuracy
FROM p"""

EXACT_QUANTILES_SQL = "WITH " + CLEAN_ROWS_CTE + "\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column, {p}e0 AS p, quantile_cont({c}::DOUBLE, {p}e0) AS value, count({c})::BIGINT AS n "
    f"FROM dedup" for c in _NUM for p in ("0.25", "0.5", "0.75"))

COLUMN_MODE_SQL = "WITH " + CLEAN_ROWS_CTE + "\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column, (SELECT {c} FROM dedup WHERE {c} IS NOT NULL GROUP BY {c} "
    f"ORDER BY count(*) DESC, {c} LIMIT 1) AS mode, (SELECT count(*) FROM dedup WHERE {c} IS NOT NULL "
    f"GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)::BIGINT AS count"
    for c in ["Department", "Gender", "Attrition", "City"])

DESCRIBE_NUMERIC_SQL = "WITH " + CLEAN_ROWS_CTE + "\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column, count({c})::BIGINT AS count, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS std, min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25e0) AS q25, "
    f"quantile_cont({c}::DOUBLE, 0.5e0) AS q50, quantile_cont({c}::DOUBLE, 0.75e0) AS q75, "
    f"max({c})::DOUBLE AS max FROM clean" for c in _NUM)

CORRELATION_MATRIX_SQL = "WITH " + CLEAN_ROWS_CTE + "\n" + "\nUNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, round(CASE WHEN regr_count({a}, {b}) >= 2 AND "
    f"regr_sxx({a}::DOUBLE, {b}::DOUBLE) > 0 AND regr_syy({a}::DOUBLE, {b}::DOUBLE) > 0 THEN "
    f"greatest(-1.0e0, least(1.0e0, regr_sxy({a}::DOUBLE, {b}::DOUBLE) / "
    f"sqrt(regr_sxx({a}::DOUBLE, {b}::DOUBLE) * regr_syy({a}::DOUBLE, {b}::DOUBLE)))) END, 2) AS r FROM clean"
    for a in _NUM for b in _NUM)

HISTOGRAM_BINS_SQL = "WITH " + RAW_ROWS_CTE + """,
s AS (SELECT CASE WHEN min(MonthlySalary) = max(MonthlySalary) THEN min(MonthlySalary) - 0.5e0 ELSE min(MonthlySalary) END AS lo,
             CASE WHEN min(MonthlySalary) = max(MonthlySalary) THEN max(MonthlySalary) + 0.5e0 ELSE max(MonthlySalary) END AS hi
      FROM raw HAVING count(MonthlySalary) > 0),
w AS (SELECT lo, hi, (hi - lo) / 15 AS w FROM s),
b AS (SELECT least(floor((MonthlySalary - lo) / w), 14)::INTEGER AS bin, count(*) AS n
      FROM raw, w WHERE MonthlySalary IS NOT NULL GROUP BY 1)
SELECT g.bin::INTEGER AS bin, lo + g.bin * w AS low, lo + (g.bin + 1) * w AS high, coalesce(b.n, 0)::BIGINT AS count
FROM w, range(15) g(bin) LEFT JOIN b ON b.bin = g.bin"""

KERNEL_DENSITY_SQL = "WITH " + RAW_ROWS_CTE + """,
s AS (SELECT count(MonthlySalary) AS n, stddev_samp(MonthlySalary) AS sd, min(MonthlySalary) AS lo,
             max(MonthlySalary) AS hi FROM raw),
p AS (SELECT n, lo, hi, sd * pow(n, -0.2e0) AS h FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT i::INTEGER AS point, lo + (hi - lo) * i / 199 AS x FROM p, range(200) r(i))
SELECT point, x, sum(exp(-0.5e0 * pow((x - MonthlySalary) / h, 2))) / (n * h * sqrt(2 * pi())) AS density,
       sum(exp(-0.5e0 * pow((x - MonthlySalary) / h, 2))) / (n * h * sqrt(2 * pi())) * n * (hi - lo) / 15 AS expected_count
FROM g, p, raw WHERE MonthlySalary IS NOT NULL GROUP BY point, x, n, h, lo, hi"""


def _box(stage: str, src: str) -> str:
    return f"""SELECT '{stage}' AS stage, q1, med AS median, q3,
       (SELECT min(MonthlySalary) FROM {src} WHERE MonthlySalary >= q1 - 1.5e0 * (q3 - q1)
          AND MonthlySalary <= q3 + 1.5e0 * (q3 - q1)) AS whisker_low,
       (SELECT max(MonthlySalary) FROM {src} WHERE MonthlySalary >= q1 - 1.5e0 * (q3 - q1)
          AND MonthlySalary <= q3 + 1.5e0 * (q3 - q1)) AS whisker_high,
       (SELECT count(*) FROM {src} WHERE MonthlySalary < q1 - 1.5e0 * (q3 - q1)
          OR MonthlySalary > q3 + 1.5e0 * (q3 - q1))::BIGINT AS beyond
FROM (SELECT quantile_cont(MonthlySalary, 0.25e0) AS q1, quantile_cont(MonthlySalary, 0.5e0) AS med,
             quantile_cont(MonthlySalary, 0.75e0) AS q3 FROM {src})"""


BOX_STATS_SQL = "WITH " + CLEAN_ROWS_CTE + "\n" + _box("before", "imputed") + "\nUNION ALL\n" + _box("after", "clean")

MISSING_REPORT_SQL = "WITH " + CLEAN_ROWS_CTE + """,
r AS (""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column, (SELECT count(*) FROM dedup WHERE {c} IS NULL) AS b, "
    f"(SELECT count(*) FROM clean WHERE {c} IS NULL) AS a"
    for c in ["Age", "Department", "YearsExperience", "MonthlySalary"]) + """)
SELECT "column", b::BIGINT AS missing_before, a::BIGINT AS missing_after FROM r
UNION ALL SELECT 'total', sum(b)::BIGINT, sum(a)::BIGINT FROM r"""


def _scaled(c: str) -> str:
    return (f"(({c})::DOUBLE - (SELECT min({c}) FROM clean)) / CASE WHEN (SELECT max({c}) FROM clean) = "
            f"(SELECT min({c}) FROM clean) THEN 1.0e0 ELSE (SELECT max({c}) - min({c}) FROM clean) END")


SCALING_REPORT_SQL = "WITH " + CLEAN_ROWS_CTE + "\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column, round(min({c})::DOUBLE, 2) AS min_before, round(max({c})::DOUBLE, 2) AS max_before, "
    f"round(avg({c}::DOUBLE), 2) AS mean_before, round(min({_scaled(c)}), 2) AS min_after, "
    f"round(max({_scaled(c)}), 2) AS max_after, round(avg({_scaled(c)}), 2) AS mean_after FROM clean"
    for c in _NUM)

TABLE_SHAPE_SQL = "WITH " + CLEAN_ROWS_CTE + """
SELECT 'raw' AS stage, (SELECT count(*) FROM raw)::BIGINT AS rows, 10 AS columns
UNION ALL SELECT 'deduplicated', (SELECT count(*) FROM dedup)::BIGINT, 10
UNION ALL SELECT 'model_ready', (SELECT count(*) FROM clean)::BIGINT,
  (6 + (SELECT count(DISTINCT Department) FROM clean) - 1 + (SELECT count(DISTINCT City) FROM clean) - 1)::INTEGER
UNION ALL SELECT 'scaled', (SELECT count(*) FROM clean)::BIGINT,
  (6 + (SELECT count(DISTINCT Department) FROM clean) + (SELECT count(DISTINCT City) FROM clean))::INTEGER"""

_ORDER = ", ".join(f"{c} NULLS FIRST" for c in sorted(_COLS, key=lambda c: c not in ("EmployeeID", "extracted_at")))

ISSUE_SAMPLE_SQL = "WITH " + RAW_ROWS_CTE + f""",
pos AS (SELECT *, row_number() OVER (ORDER BY {_ORDER}) AS position FROM raw),
cand AS (
  (SELECT 0 AS priority, 'missing_age' AS reason, * FROM pos WHERE Age IS NULL ORDER BY position LIMIT 2)
  UNION ALL
  (SELECT 1, 'lowercase_city', * FROM pos WHERE {LOWERCASE_PRED.format(c="City")} ORDER BY position LIMIT 2)
  UNION ALL
  (SELECT 2, 'first_rows', * FROM pos ORDER BY position LIMIT 2)
),
firsts AS (SELECT *, row_number() OVER (PARTITION BY position ORDER BY priority) AS k FROM cand)
SELECT reason, {", ".join(_COLS)} FROM firsts WHERE k = 1 ORDER BY priority, position"""
