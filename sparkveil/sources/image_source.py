"""Decode JPEG, GIF and interlaced PNG pictures with Spark's image source, which runs on the JVM.

The image source reads files, not columns, so the pictures are written out once below the shared
work folder and their pixels come back under the same ids.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkveil.session import job_dir
from sparkveil.sources.media_files import write_files

#: Folders that the copies are spread over.
FOLDERS = 64


def needs_image_source(content: Column) -> Column:
    """True for JPEG and GIF files and for interlaced PNG files, by content."""
    head = F.hex(F.substring(content, 1, 29))
    interlaced = head.startswith("89504E470D0A1A0A") & head.endswith("01")
    return F.coalesce(head.startswith("FFD8FF") | head.startswith("47494638") | interlaced, F.lit(False))


#: The next JPEG marker in compressed data, where 00 and restart marks after FF are data.
_MARKER = re.compile(rb"\xff+([^\x00\xff\xd0-\xd7])", re.DOTALL)
_START_OF_SCAN, _END = 0xDA, 0xD9


def jpeg_is_complete(data: bytes) -> bool:
    """Whether a JPEG's own segments reach its end marker.

    Without it, a picture would decode with a blank part.  Lengths are followed from segment to segment, so an
    end marker of an embedded preview doesn't count, and data behind the picture doesn't matter.
    """
    at = 2
    while found := _MARKER.match(data, at):
        kind, at = found[1][0], found.end()
        if kind == _END:
            return True
        if at + 2 > len(data):
            return False
        at += int.from_bytes(data[at : at + 2], "big")
        if kind == _START_OF_SCAN:
            following = _MARKER.search(data, at)
            if not following:
                return False
            at = following.start()
    return False


def _is_complete(data: bytes) -> bool:
    """False for a JPEG that breaks off."""
    return not data.startswith(b"\xff\xd8\xff") or jpeg_is_complete(data)


def decode_by_image_source(files: DataFrame) -> DataFrame | None:
    """``file_id, width, height, channels, data`` (BGR, grey or BGRA bytes) of the files that decode.

    ``files`` has ``file_id`` and ``content``.  Returns None if no file is there to decode.
    """
    spark = files.sparkSession
    folder = job_dir(spark, "pictures")
    path = F.format_string("part=%d/%d", F.pmod(F.col("file_id"), F.lit(FOLDERS)), "file_id")
    # Files are checked where they are written, so that a task needs one Python worker, not two.
    if not write_files(files.where(F.length("content") > 0).select(path.alias("path"), "content"), folder, _is_complete):
        return None
    images = spark.read.format("image").option("dropInvalid", "true").option("ignoreCorruptFiles", "true").load(folder)
    return images.select(
        F.substring_index("image.origin", "/", -1).cast("long").alias("file_id"),
        "image.width", "image.height", F.col("image.nChannels").alias("channels"), "image.data",
    )
