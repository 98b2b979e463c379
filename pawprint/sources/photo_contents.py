"""Photos of any common format that arrive as bytes in a column.

Spark decodes images from files only. So the bytes are written once as files to a folder that all
executors share, and Spark's image source reads them. Its decoder shows a part of some truncated
files; a look at the frame of the format, up to its end mark, rules these out before.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawprint.session import local_path
from pawprint.sources.photos import PNG_SIGNATURE, read_images

#: Photos handed to a Python worker at once.
PHOTOS_PER_BATCH = 64
_JPEG = b"\xff\xd8"


def jpeg_ends(content: bytes) -> bool:
    """Whether a JPEG file's segments follow each other up to the end mark."""
    at = 2
    while True:
        if content[at:at + 1] != b"\xff":
            return False
        kind = content[at + 1:at + 2]
        if kind == b"\xff":
            at += 1
        elif kind == b"\xd9":
            return True
        elif len(content) < at + 4:
            return False
        else:
            at += 2 + int.from_bytes(content[at + 2:at + 4])
            if kind == b"\xda":
                # Image data: a mark in it is followed by 00, or is one of the restart marks D0 to D7.
                at = content.find(b"\xff", at)
                while at >= 0 and (content[at + 1:at + 2] == b"\0" or b"\xd0" <= content[at + 1:at + 2] <= b"\xd7"):
                    at = content.find(b"\xff", at + 2)
                if at < 0:
                    return False


def png_ends(content: bytes) -> bool:
    """Whether a PNG file's chunks follow each other up to the end chunk, with right checksums."""
    at = len(PNG_SIGNATURE)
    while len(content) >= at + 12:
        size = int.from_bytes(content[at:at + 4])
        body = content[at + 4:at + 8 + size]
        if content[at + 8 + size:at + 12 + size] != struct.pack(">I", zlib.crc32(body)):
            return False
        if body[:4] == b"IEND":
            return True
        at += 12 + size
    return False


def content_problem(content: bytes | None) -> str | None:
    """Why a photo's bytes can't be decoded: unreadable, empty, no_image or truncated; None where they may be."""
    if content is None:
        return "unreadable"
    if not content:
        return "empty"
    if content.startswith(_JPEG):
        return None if jpeg_ends(content) else "truncated"
    if content.startswith(PNG_SIGNATURE):
        return None if png_ends(content) else "truncated"
    return "no_image"


def eight_bit_grey(content: bytes) -> bytes:
    """A PNG of 16-bit grey as one of 8-bit grey with alpha; other files as they are.

    Both have two bytes per pixel, and the high byte becomes the grey value. Spark's image source
    would take the low one.
    """
    if content.startswith(PNG_SIGNATURE) and content[24:26] == b"\x10\0":
        header = content[12:24] + b"\x08\x04" + content[26:29]
        return content[:12] + header + struct.pack(">I", zlib.crc32(header)) + content[33:]
    return content


@F.pandas_udf(T.StringType())
def problem_udf(contents: pd.Series) -> pd.Series:
    return contents.map(content_problem, na_action=None)


def decoded_contents(photos: DataFrame, folder: str) -> DataFrame:
    """Decode the photos (key, content) by way of files under ``folder``, which is new and shared.

    ``key`` is a string that can be a file name. Returns key, height, width, n_channels and pixels
    as :func:`pawprint.sources.photos.read_images` gives them, null where a photo does not decode.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = pyarrow.fs.FileSystem.from_uri(local_path(folder))
        files.create_dir(path)
        for batch in batches:
            for key, content in zip(batch.column("key").to_pylist(), batch.column("content").to_pylist()):
                # A repeated task writes the same bytes under the same name.
                with files.open_output_stream(f"{path}/{key}") as out:
                    out.write(eight_bit_grey(content))
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)], pa.int64())], ["n"])

    spark = photos.sparkSession
    if not photos.select("key", "content").mapInArrow(write, "n long").agg(F.sum("n")).first()[0]:
        return spark.createDataFrame([], "key string, height int, width int, n_channels int, pixels binary")
    return read_images(spark, folder).select(
        F.substring_index("path", "/", -1).alias("key"), "height", "width", "n_channels", "pixels")
