"""Test how rows are distributed across tasks when loading the monthly silver partitions."""

from forecourt.sources.folders import read_csv_folder
from tests.support import make_csv_bytes, make_observation

ROWS = [make_observation(day) for day in ("04/01/2021", "01/03/2021", None)] * 8


def test_partition_size_stays_bounded_as_input_grows(spark, settings, tmp_path):
    def get_max_partition_size(num_rows: int) -> int:
        (input_dir := tmp_path / str(num_rows)).mkdir()
        (input_dir / "a.csv").write_bytes(
            make_csv_bytes(*[make_observation("04/01/2021")] * num_rows)
        )
        with settings({"spark.sql.files.maxPartitionBytes": "256k"}):
            partition_ids_df = read_csv_folder(spark, str(input_dir)).selectExpr(
                "spark_partition_id() AS task"
            )
            partition_sizes = [
                size for _, size in partition_ids_df.groupBy("task").count().collect()
            ]
        assert sum(partition_sizes) == num_rows
        return max(partition_sizes)

    assert get_max_partition_size(40_000) < 1.1 * get_max_partition_size(10_000)
