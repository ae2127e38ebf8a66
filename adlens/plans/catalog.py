"""The data directory as named inputs of the jobs.

A data directory holds one Parquet table per input:

* `ad_events`: the typed ad log (85 columns);
* `log_lines`: raw log text, (file_name, line_no, line);
* `app_dict_lines`: raw app dictionary text, (line_no, line);
* `app_names`: the stored app dictionary, (appid, appname);
* `stop_word_lines`: raw stop-word file, (line);
* `stop_word_additions`: stop words reported since, growing with the log, (word);
* `geo_replies`: stored reverse-geocoder replies, (lat, longitude, body);
* `area_cells`: the stored business-area dictionary, (geohash, business);
* `province_buckets`: fixed province-to-bucket table, (provincename, bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators.dictionaries import parse_app_dictionary, stop_word_set
from adlens.sources.tables import read_table, scan_parquet_log, table_path


class Catalog:
    """Lazy readers for the tables of one data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def events(self) -> DataFrame:
        return scan_parquet_log(self.spark, table_path(self.data_dir, "ad_events"))

    def log_lines(self) -> DataFrame:
        return self.table("log_lines")

    def apps(self) -> DataFrame:
        """The app dictionary parsed from its raw lines, one row per app ID."""
        return parse_app_dictionary(self.table("app_dict_lines"))

    def stored_apps(self) -> DataFrame:
        return self.table("app_names")

    def stop_words(self) -> DataFrame:
        return stop_word_set(self.table("stop_word_lines"))

    def stop_word_additions(self) -> DataFrame:
        return self.table("stop_word_additions")

    def areas(self) -> DataFrame:
        return self.table("area_cells")

    def geo_replies(self) -> DataFrame:
        return self.table("geo_replies")

    def province_buckets(self) -> DataFrame:
        return self.table("province_buckets")
