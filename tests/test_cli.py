from vigil import jobs
from vigil.__main__ import main


def test_command_line_writes_the_job_result(spark, sf001, tmp_path):
    out = str(tmp_path / "urine")
    main(["hourly_urine", sf001, out])
    assert spark.read.parquet(out).count() == jobs.hourly_urine(spark, sf001).count()
