"""Face box layouts brought to ``x, y, w, h`` and clipped to the image, as Spark expressions.

Detectors report boxes in three layouts (stored in ``coords``):

* ``haar`` (and ``skin``, the built-in colour-rule detector):  x, y, w, h;
* ``mtcnn``: float corners x1, y1, x2, y2, each truncated toward zero first;
* ``hog``:   top, right, bottom, left.

Clipping keeps the part of the box inside a ``W x H`` image; a box with nothing left
(or on an image that does not decode) is not kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(i: int) -> Column:
    return F.get(F.col("coords"), i)


def _trunc(c: Column) -> Column:
    return c.cast("long")


def box_xywh(detector: Column | None = None) -> Column:
    """Struct ``(x, y, w, h)`` (longs) from ``coords`` in the detector's layout."""
    det = F.col("detector") if detector is None else detector
    x1, y1, x2, y2 = (_trunc(_c(i)) for i in range(4))
    top, right, bottom, left = (_trunc(_c(i)) for i in range(4))
    return (
        F.when(det.isin("haar", "skin"), F.struct(x1.alias("x"), y1.alias("y"), x2.alias("w"), y2.alias("h")))
        .when(det == "mtcnn", F.struct(x1.alias("x"), y1.alias("y"), (x2 - x1).alias("w"), (y2 - y1).alias("h")))
        .when(
            det == "hog",
            F.struct(left.alias("x"), top.alias("y"), (right - left).alias("w"), (bottom - top).alias("h")),
        )
    )


def clip_box(box: Column, width: Column, height: Column) -> Column:
    """Clip ``box`` to the image: x' = max(0, x), w' = min(W, x + w) - x', likewise y and h."""
    x0 = F.greatest(F.lit(0).cast("long"), box["x"])
    y0 = F.greatest(F.lit(0).cast("long"), box["y"])
    w = F.least(width.cast("long"), box["x"] + box["w"]) - x0
    h = F.least(height.cast("long"), box["y"] + box["h"]) - y0
    return F.struct(x0.alias("x"), y0.alias("y"), w.alias("w"), h.alias("h"))


def box_kept(clipped: Column) -> Column:
    """True when a clipped box still covers at least one pixel."""
    return (clipped["w"] > 0) & (clipped["h"] > 0)
