"""Feature extraction jobs: photos to feature rows, and restart planning."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawprint.operators.photos import embed_photos, embed_pixels, photos_pending_extraction
from pawprint.session import small_arrow_batches
from pawprint.sources.feature_lines import feature_line
from pawprint.sources.photo_contents import PHOTOS_PER_BATCH, decoded_contents, problem_udf
from pawprint.sources.photos import base_name, latest_photos, with_class_index


def extract_features(photos: DataFrame, out_dir: str, model_factory: Callable) -> DataFrame:
    """Embed every usable photo and write feature rows; returns the written rows.

    Rows are written in the raw feature-line layout (file_path, line_no, line,
    written_at), one line per photo named ``features/<image>.json``, so the
    ingest job reads them like any other extraction output.
    """
    embedded = embed_photos(photos, model_factory)
    return write_feature_lines(embedded, out_dir)


def write_feature_lines(embedded: DataFrame, out_dir: str) -> DataFrame:
    """Write embedded photos in the raw feature-line layout, and return the rows written."""
    spark = embedded.sparkSession
    rows = embedded.select(
        F.concat(F.lit("features/"), base_name(F.col("path")), F.lit(".json")).alias("file_path"),
        F.lit(1).alias("line_no"),
        feature_line(F.col("class_name"), F.col("sample_index"), F.col("features")).alias("line"),
        F.current_timestamp().alias("written_at"),
    )
    rows.write.mode("overwrite").parquet(f"{out_dir}/feature_lines")
    return spark.read.parquet(f"{out_dir}/feature_lines")


def extract_uploaded_photos(uploads: DataFrame, out_dir: str, model_factory: Callable) -> DataFrame:
    """Embed uploaded photos (path, content, uploaded_at) of any common format.

    Only the latest upload of each path counts. Returns path, class_name, sample_index and
    features. Under the new folder ``out_dir``, ``feature_lines`` holds the features in the raw
    line layout, and ``unusable`` the other paths with the first reason: the content is unreadable
    (null), empty, no_image or truncated, the name gives no class or index (bad_name), or the
    decoder fails (undecodable).
    """
    spark = uploads.sparkSession
    latest = with_class_index(latest_photos(uploads.withColumnRenamed("uploaded_at", "modified_at")))
    judged = latest.withColumn("reason", F.coalesce(problem_udf("content"), F.when(~F.col("valid"), "bad_name")))
    judged = judged.withColumn("key", F.sha2("path", 256))
    with small_arrow_batches(spark, PHOTOS_PER_BATCH):
        judged.write.parquet(f"{out_dir}/photos")
        photos = spark.read.schema(judged.schema).parquet(f"{out_dir}/photos")
        decoded = decoded_contents(photos.where("reason IS NULL").select("key", "content"), f"{out_dir}/files")
        # Only features, not pixels, are shuffled to find their paths again.
        embed_pixels(decoded.where("height IS NOT NULL"), model_factory).write.parquet(f"{out_dir}/embedded")
    embedded = spark.read.parquet(f"{out_dir}/embedded")
    names = photos.select("key", "path", "class_name", "sample_index", "reason")
    result = names.join(embedded, "key").select("path", "class_name", "sample_index", "features")
    names.join(embedded.select("key"), "key", "left_anti").select(
        "path", F.coalesce("reason", F.lit("undecodable")).alias("reason")).write.parquet(f"{out_dir}/unusable")
    write_feature_lines(result, out_dir)
    return result


def write_pending(photos: DataFrame, samples: DataFrame, out_dir: str) -> DataFrame:
    """Write the photos the next extraction run must embed; returns them."""
    spark = photos.sparkSession
    photos_pending_extraction(photos, samples).write.mode("overwrite").parquet(f"{out_dir}/pending")
    return spark.read.parquet(f"{out_dir}/pending")
