"""Test running a corpus job from the command line."""

from kerbline.llm.__main__ import main
from tests.support import table_rows


def test_job_writes_result_to_output_directory(spark, small_dir, tmp_path):
    main(["secret_spans", "--data", small_dir, "--output", f"{tmp_path}/spans"])
    output_df = spark.read.parquet(f"{tmp_path}/spans")
    assert output_df.count() == len(table_rows(small_dir, "documents"))
