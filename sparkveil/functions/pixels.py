"""Per-image NumPy helpers run inside Arrow batches: decode, colour, fingerprint, blur, resize.

Pixels travel between steps in Spark's image layout: row-major bytes, channels last,
blue-green-red order, three channels after :func:`to_bgr3`.  Decoding covers PNG (all
colour types, 1-16 bit, not interlaced) and uncompressed BMP (24 and 32 bit); other
formats are decoded by :mod:`sparkveil.sources.image_source`.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


class DecodeError(ValueError):
    """A file that is not a complete image of a supported format."""


def sniff_format(data: bytes) -> str | None:
    """Format named by the file signature: ``png``, ``bmp``, ``jpeg``, ``gif`` or None."""
    if data.startswith(PNG_SIGNATURE):
        return "png"
    if data.startswith(b"BM"):
        return "bmp"
    if data.startswith(b"\xff\xd8\xff"):
        return "jpeg"
    if data.startswith(b"GIF87a") or data.startswith(b"GIF89a"):
        return "gif"
    return None


def _paeth(a: int, b: int, c: int) -> int:
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def _unfilter(raw: bytes, height: int, stride: int, bpp: int) -> np.ndarray:
    out = np.zeros((height, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.uint8)
    pos = 0
    for y in range(height):
        kind = raw[pos]
        row = np.frombuffer(raw, dtype=np.uint8, count=stride, offset=pos + 1)
        pos += stride + 1
        if kind == 0:
            cur = row.copy()
        elif kind == 1:
            lanes = row.reshape(-1, bpp) if stride % bpp == 0 else None
            if lanes is not None:
                cur = (np.cumsum(lanes.astype(np.int64), axis=0) & 0xFF).astype(np.uint8).reshape(-1)
            else:
                vals = row.tolist()
                for i in range(bpp, stride):
                    vals[i] = (vals[i] + vals[i - bpp]) & 0xFF
                cur = np.array(vals, dtype=np.uint8)
        elif kind == 2:
            cur = ((row.astype(np.int16) + prev) & 0xFF).astype(np.uint8)
        elif kind in (3, 4):
            vals, up = row.tolist(), prev.tolist()
            for i in range(stride):
                left = vals[i - bpp] if i >= bpp else 0
                if kind == 3:
                    vals[i] = (vals[i] + ((left + up[i]) >> 1)) & 0xFF
                else:
                    upleft = up[i - bpp] if i >= bpp else 0
                    vals[i] = (vals[i] + _paeth(left, up[i], upleft)) & 0xFF
            cur = np.array(vals, dtype=np.uint8)
        else:
            raise DecodeError(f"bad PNG filter type {kind}")
        out[y] = cur
        prev = cur
    return out


def decode_png(data: bytes) -> tuple[np.ndarray, int]:
    """Pixels (height, width, channels) in stored order (grey, grey+alpha, RGB, RGBA) and channels."""
    if not data.startswith(PNG_SIGNATURE):
        raise DecodeError("not a PNG file")
    pos, ihdr, palette, trns, idat, ended = 8, None, None, None, [], False
    while pos + 8 <= len(data):
        (length,) = struct.unpack(">I", data[pos : pos + 4])
        kind = data[pos + 4 : pos + 8]
        body = data[pos + 8 : pos + 8 + length]
        crc = data[pos + 8 + length : pos + 12 + length]
        if len(body) < length or len(crc) < 4:
            raise DecodeError("truncated PNG chunk")
        if zlib.crc32(kind + body) & 0xFFFFFFFF != struct.unpack(">I", crc)[0]:
            raise DecodeError(f"bad CRC in PNG chunk {kind!r}")
        if kind == b"IHDR":
            ihdr = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"tRNS":
            trns = body
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
            break
        pos += 12 + length
    if ihdr is None or not idat or not ended:
        raise DecodeError("incomplete PNG (missing header, data or end chunk)")
    width, height, depth, colour, _, _, interlace = ihdr
    if width == 0 or height == 0:
        raise DecodeError("empty PNG")
    if interlace:
        raise DecodeError("interlaced PNG is not supported")
    samples = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}.get(colour)
    if samples is None or depth not in (1, 2, 4, 8, 16):
        raise DecodeError(f"unsupported PNG colour type {colour} depth {depth}")
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error as err:
        raise DecodeError(f"corrupt PNG data: {err}") from err
    stride = (width * samples * depth + 7) // 8
    if len(raw) < height * (stride + 1):
        raise DecodeError("PNG data shorter than the image")
    rows = _unfilter(raw, height, stride, max(1, samples * depth // 8))
    if depth == 16:
        px = rows.reshape(height, width * samples, 2)[:, :, 0].reshape(height, width, samples)
    elif depth < 8:
        bits = np.unpackbits(rows, axis=1).reshape(height, -1, depth)
        vals = bits.dot(1 << np.arange(depth - 1, -1, -1)).astype(np.uint8)[:, : width * samples]
        if colour == 0:
            vals = (vals.astype(np.uint16) * 255 // ((1 << depth) - 1)).astype(np.uint8)
        px = vals.reshape(height, width, samples)
    else:
        px = rows.reshape(height, width, samples)
    if colour == 3:
        if palette is None:
            raise DecodeError("palette PNG without palette")
        index = px[:, :, 0]
        if index.max() >= len(palette):
            raise DecodeError("palette index out of range")
        rgb = palette[index]
        if trns is not None:
            alpha = np.full(len(palette), 255, dtype=np.uint8)
            alpha[: len(trns)] = np.frombuffer(trns, dtype=np.uint8)[: len(palette)]
            return np.dstack([rgb, alpha[index]]), 4
        return rgb, 3
    return px, samples


def decode_bmp(data: bytes) -> tuple[np.ndarray, int]:
    """Pixels (height, width, channels) in BGR(A) order from an uncompressed 24/32-bit BMP."""
    if len(data) < 54 or not data.startswith(b"BM"):
        raise DecodeError("truncated BMP header")
    offset = struct.unpack("<I", data[10:14])[0]
    width, height, _, bits, compression = struct.unpack("<iiHHI", data[18:34])
    if bits not in (24, 32) or compression not in (0, 3) or width <= 0 or height == 0:
        raise DecodeError(f"unsupported BMP ({bits} bit, compression {compression})")
    rows = abs(height)
    stride = ((width * bits // 8) + 3) & ~3
    if len(data) < offset + stride * rows:
        raise DecodeError("BMP pixel data is truncated")
    px = np.frombuffer(data, dtype=np.uint8, count=stride * rows, offset=offset).reshape(rows, stride)
    px = px[:, : width * bits // 8].reshape(rows, width, bits // 8)
    if height > 0:
        px = px[::-1]
    return np.ascontiguousarray(px[:, :, :3]), 3


def decode(data: bytes) -> tuple[str, np.ndarray, int]:
    """``(format, pixels as stored, channels)``; PNG pixels are RGB(A)/grey, BMP pixels BGR."""
    if not data:
        raise DecodeError("empty file")
    fmt = sniff_format(data)
    if fmt == "png":
        px, channels = decode_png(data)
    elif fmt == "bmp":
        px, channels = decode_bmp(data)
    elif fmt is None:
        raise DecodeError("not an image (unknown signature)")
    else:
        raise DecodeError(f"{fmt} decoding is not available")
    return fmt, px, channels


def to_bgr3(fmt: str, px: np.ndarray) -> np.ndarray:
    """Three-channel BGR: grey copied to all channels, alpha dropped, RGB reversed."""
    if px.shape[2] in (1, 2):
        grey = px[:, :, 0]
        return np.ascontiguousarray(np.dstack([grey, grey, grey]))
    if fmt == "bmp":
        return np.ascontiguousarray(px[:, :, :3])
    return np.ascontiguousarray(px[:, :, 2::-1])


def checksum(values: np.ndarray) -> int:
    """Sum of value * (1 + flat index) over row-major bytes (catches swapped axes or channels)."""
    flat = values.reshape(-1).astype(np.int64)
    return int(flat.dot(np.arange(1, flat.size + 1, dtype=np.int64)))


def grey(bgr: np.ndarray) -> np.ndarray:
    """0.299 R + 0.587 G + 0.114 B, rounded to the nearest integer."""
    b, g, r = (bgr[:, :, i].astype(np.float64) for i in range(3))
    return np.rint(0.299 * r + 0.587 * g + 0.114 * b).clip(0, 255).astype(np.uint8)


def gaussian_kernel(size: int = 99, sigma: float = 30.0) -> np.ndarray:
    """Normalized 1-D Gaussian weights of ``size`` taps."""
    half = size // 2
    i = np.arange(-half, half + 1, dtype=np.float64)
    k = np.exp(-(i * i) / (2.0 * sigma * sigma))
    return k / k.sum()


def _blur_axis(a: np.ndarray, axis: int, kernel: np.ndarray) -> np.ndarray:
    half = len(kernel) // 2
    pad = [(0, 0)] * a.ndim
    pad[axis] = (half, half)
    padded = np.pad(a, pad, mode="reflect")
    windows = np.lib.stride_tricks.sliding_window_view(padded, len(kernel), axis=axis)
    return windows @ kernel


def blur_box(img: np.ndarray, x: int, y: int, w: int, h: int, kernel: np.ndarray) -> None:
    """Gaussian-blur the crop ``[y:y+h, x:x+w]`` in place, the crop alone, mirrored edges."""
    crop = img[y : y + h, x : x + w].astype(np.float64)
    blurred = _blur_axis(_blur_axis(crop, 1, kernel), 0, kernel)
    img[y : y + h, x : x + w] = np.rint(blurred).clip(0, 255).astype(np.uint8)


def _resample_matrix(src: int, dst: int, antialias: bool) -> np.ndarray:
    scale = src / dst
    support = max(scale, 1.0) if antialias else 1.0
    centre = (np.arange(dst) + 0.5) * scale
    taps = np.arange(src) + 0.5
    weights = np.clip(1.0 - np.abs((taps[None, :] - centre[:, None]) / support), 0.0, None)
    return weights / weights.sum(axis=1, keepdims=True)


def resize(img: np.ndarray, width: int, height: int, antialias: bool) -> np.ndarray:
    """Bilinear resize with half-pixel centres; with ``antialias`` the filter widens when shrinking."""
    wy = _resample_matrix(img.shape[0], height, antialias)
    wx = _resample_matrix(img.shape[1], width, antialias)
    rows = np.tensordot(wy, img.astype(np.float64), axes=(1, 0))
    out = np.tensordot(rows, wx, axes=(1, 1)).transpose(0, 2, 1)
    return np.rint(out).clip(0, 255).astype(np.uint8)


def to_tensor(rgb: np.ndarray) -> np.ndarray:
    """Channel-first float32 values ``(p/255 - 0.5)/0.5`` from channel-last RGB bytes."""
    x = rgb.astype(np.float32) / np.float32(255.0)
    x = (x - np.float32(0.5)) / np.float32(0.5)
    return np.ascontiguousarray(np.transpose(x, (2, 0, 1)))


def from_tensor(tensor: np.ndarray) -> np.ndarray:
    """Channel-last RGB bytes from channel-first floats: ``floor((v + 1) * 127.5)`` in float32."""
    v = (tensor.astype(np.float32) + np.float32(1.0)) * np.float32(127.5)
    return np.ascontiguousarray(np.transpose(np.floor(v).clip(0, 255).astype(np.uint8), (1, 2, 0)))


def _png_chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def encode_png(bgr: np.ndarray) -> bytes:
    """An 8-bit RGB PNG of three-channel BGR pixels."""
    rgb = np.ascontiguousarray(bgr[:, :, ::-1])
    height, width = rgb.shape[:2]
    raw = b"".join(b"\x00" + rgb[y].tobytes() for y in range(height))
    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return PNG_SIGNATURE + _png_chunk(b"IHDR", header) + _png_chunk(b"IDAT", zlib.compress(raw, 6)) + _png_chunk(b"IEND", b"")


def encode_bmp(bgr: np.ndarray) -> bytes:
    """A 24-bit bottom-up BMP of three-channel BGR pixels."""
    height, width = bgr.shape[:2]
    stride = (width * 3 + 3) & ~3
    rows = np.zeros((height, stride), dtype=np.uint8)
    rows[:, : width * 3] = bgr.reshape(height, width * 3)
    body = rows[::-1].tobytes()
    info = struct.pack("<IiiHHIIiiII", 40, width, height, 1, 24, 0, len(body), 2835, 2835, 0, 0)
    return b"BM" + struct.pack("<IHHI", 14 + len(info) + len(body), 0, 0, 14 + len(info)) + info + body


def encode(fmt: str, bgr: np.ndarray) -> bytes:
    """Encode in the input's format; formats without an encoder fall back to PNG."""
    return encode_bmp(bgr) if fmt == "bmp" else encode_png(bgr)
