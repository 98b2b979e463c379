"""Uploaded photos of all layouts, made by the JVM's encoders or by hand."""

import struct
import zlib

import numpy as np
import pytest
from pawprint.plans.extraction import extract_uploaded_photos
from pawprint.sources.photo_contents import content_problem, decoded_contents

H, W = 9, 13


def _colours():
    rows, columns = np.mgrid[:H, :W]
    return np.stack([rows * 25, columns * 18, (rows * 7 + columns * 11) % 256], axis=2).astype(np.uint8)


def _encoded(spark, kind, colours, image_type=5, progressive=False):
    """An image file written by the JVM; type 5 is colour, 10 grey and 13 palette."""
    jvm = spark.sparkContext._jvm
    image = jvm.java.awt.image.BufferedImage(colours.shape[1], colours.shape[0], image_type)
    for r, row in enumerate(colours.tolist()):
        for c, (red, green, blue) in enumerate(row):
            image.setRGB(c, r, (red << 16 | green << 8 | blue) - (1 << 24))
    writer = jvm.javax.imageio.ImageIO.getImageWritersByFormatName(kind).next()
    out = jvm.java.io.ByteArrayOutputStream()
    target = jvm.javax.imageio.ImageIO.createImageOutputStream(out)
    writer.setOutput(target)
    settings = writer.getDefaultWriteParam()
    if progressive:
        settings.setProgressiveMode(1)
    writer.write(None, jvm.javax.imageio.IIOImage(image, None, None), settings)
    target.flush()
    return bytes(out.toByteArray())


def _png16(samples, colour_type):
    """A PNG with 16 bits per sample and no filters."""
    def chunk(name, body):
        return struct.pack(">I", len(body)) + name + body + struct.pack(">I", zlib.crc32(name + body))
    lines = b"".join(b"\0" + row.astype(">u2").tobytes() for row in samples)
    header = struct.pack(">IIBBBBB", samples.shape[1], samples.shape[0], 16, colour_type, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(lines)) + chunk(b"IEND", b"")


def _rgb(row):
    pixels = np.frombuffer(row["pixels"], np.uint8).reshape(row["height"], row["width"], row["n_channels"])
    return np.repeat(pixels, 3, axis=2) if row["n_channels"] == 1 else pixels[:, :, 2::-1]


def test_layouts_decode_to_their_colours(spark, scratch):
    colours = _colours()
    even = np.broadcast_to(np.array([200, 90, 40], np.uint8), (H, W, 3))
    palette = (colours // 128 * 255).astype(np.uint8)
    rng = np.random.default_rng(1)
    low = rng.integers(0, 256, (H, W, 3))
    grey = colours[:, :, 0].astype(int)
    made = {"colour": (_encoded(spark, "png", colours), colours, 0),
            "interlaced": (_encoded(spark, "png", colours, progressive=True), colours, 0),
            "palette": (_encoded(spark, "png", palette, 13), palette, 0),
            "grey16": (_png16(grey * 256 + low[:, :, 0], 0), np.repeat(grey[:, :, None], 3, axis=2), 0),
            "colour16": (_png16(colours.astype(int) * 256 + low, 2), colours, 1),
            "jpeg": (_encoded(spark, "jpg", even), even, 3)}
    photos = spark.createDataFrame([(k, bytearray(v[0])) for k, v in made.items()], "key string, content binary")
    found = {r["key"]: r for r in decoded_contents(photos, f"{scratch}/files").collect()}
    assert found.keys() == made.keys()
    for name, (_, expected, off) in made.items():
        assert np.abs(_rgb(found[name]).astype(int) - expected).max() <= off, name


def test_problems_of_contents(spark):
    jpeg, png = _encoded(spark, "jpg", _colours()), _encoded(spark, "png", _colours())
    assert content_problem(jpeg) is content_problem(png) is content_problem(jpeg + b"more") is None
    assert {content_problem(jpeg[:k]) for k in range(2, len(jpeg))} == {"truncated"}
    assert {content_problem(png[:k]) for k in range(8, len(png))} == {"truncated"}
    assert [content_problem(c) for c in (None, b"", b"words")] == ["unreadable", "empty", "no_image"]
