"""Tests for output compression. Size matters because results are written to the export, journal and every target."""

import gzip

import pyarrow.parquet as pq

from forecourt.schemas import SERIES_COUNTS
from forecourt.settings import RefreshSettings
from tests.rows import RUN_DATE


def publish(spark, base_dir, **settings):
    store_config = {
        "source": {"folder": str(base_dir)},
        "targets": {"primary": {"folder": f"{base_dir}/primary"}},
    }
    destination = RefreshSettings.of(
        spark, {**store_config, "export_dir": f"{base_dir}/export", **settings}
    ).destination
    df = spark.range(0, 5000, 1, 1).selectExpr(
        "concat('朗逸, series ', id % 7) AS series", "id % 50 AS count_s"
    )
    destination.publish({SERIES_COUNTS: df}, RUN_DATE)


def test_gzip_export_preserves_content_and_reduces_size(spark, tmp_path):
    publish(spark, tmp_path / "usual")
    publish(spark, tmp_path / "plain", gzip_export=False)
    (gzip_path,) = tmp_path.glob("usual/export/series_counts/part-*.csv.gz")
    (csv_path,) = tmp_path.glob("plain/export/series_counts/part-*.csv")
    assert gzip.decompress(gzip_path.read_bytes()) == csv_path.read_bytes()
    assert csv_path.read_bytes().startswith(
        'series,count_s\r\n"朗逸, series 0",0\r\n'.encode()
    )
    assert gzip_path.stat().st_size < csv_path.stat().st_size / 4


def test_journal_and_targets_use_zstd_compression(spark, tmp_path):
    publish(spark, tmp_path)
    for subdir in ("export/_journal", "primary"):
        files = (tmp_path / subdir).rglob("part-*.parquet")
        assert {
            pq.read_metadata(file).row_group(0).column(0).compression for file in files
        } == {"ZSTD"}
