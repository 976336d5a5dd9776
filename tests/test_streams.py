"""Streaming jobs stopped and started again on the same work folder."""

import pytest

from prepkit.streaming import employee_stream as streams

JOBS = [streams.stream_deduplicate_records, streams.stream_quality_counts_by_day,
        streams.stream_department_summary, streams.stream_attrition_by_city]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_restart_neither_loses_nor_repeats_rows(spark, data_root, tmp_path, job):
    extract = spark.read.parquet(f"{data_root}/sf0.001/employee_records.parquet").limit(120).coalesce(1).cache()
    tables, work = tmp_path / "tables", tmp_path / "work"
    table = str(tables / "employee_records.parquet")
    extract.write.parquet(table)
    first = rows(job(spark, str(tables), str(work)))

    # As if the job had died after writing its last batch and before noting that it had.
    last = max((work / "checkpoint" / "commits").glob("[0-9]*"), key=lambda file: int(file.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
    assert rows(job(spark, str(tables), str(work))) == first

    # New rows, and copies of rows that came before the restart.
    extract.limit(70).selectExpr("* except (EmployeeID)", "EmployeeID + 1000000 as EmployeeID").select(extract.columns) \
        .union(extract.limit(30)).coalesce(1).write.mode("append").parquet(table)
    resumed = rows(job(spark, str(tables), str(work)))
    assert resumed != first
    whole = rows(job(spark, str(tables), str(tmp_path / "afresh")))
    assert len(resumed) == len(whole)
    for got, expected in zip(resumed, whole):
        assert list(got) == [pytest.approx(value) if isinstance(value, float) else value for value in expected]
