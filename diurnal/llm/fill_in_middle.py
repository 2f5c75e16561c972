"""Fill-in-the-middle training texts: a text is cut in three, and its middle goes last.

Cuts fall between units (a run of letters A-Z in either case, or any other
character) or between characters. Texts stay UTF-8 bytes throughout. An index
of the characters that take several bytes turns a place in bytes into one in
characters and back; between those characters the two run in step.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .storage import utf8

#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Texts of a hundred that are cut, and cut ones of a hundred that begin with the suffix.
CUT, SUFFIX_FIRST = 90, 20

PLAIN, PREFIX_FIRST_FORM, SUFFIX_FIRST_FORM = "plain", "psm", "spm"
RESULT = "struct<units:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output:string>"

#: Bytes looked through at once for a unit.
BLOCK = 1 << 20


@dataclass(frozen=True)
class WideCharacters:
    """The characters of a text that take several bytes: their places, counted
    in characters, and the bytes beyond one a character up to and with each."""

    places: np.ndarray
    excess: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray) -> WideCharacters:
        at = np.flatnonzero(data >= 0xC0)
        more = 1 + (data[at] >= 0xE0) + (data[at] >= 0xF0).astype(np.int64)
        excess = np.cumsum(more)
        return cls(at - excess + more, excess)

    def byte(self, place: int) -> int:
        """Where the character at ``place`` begins."""
        before = int(np.searchsorted(self.places, place))
        return place + (int(self.excess[before - 1]) if before else 0)

    def character(self, byte: int) -> int:
        """How many characters end at or before ``byte``, where one begins or the text ends."""
        ends = self.places + self.excess + 1
        before = int(np.searchsorted(ends, byte, "right"))
        return byte - (int(self.excess[before - 1]) if before else 0)


def unit_starts(data: np.ndarray) -> np.ndarray:
    """For each byte of a UTF-8 text whether a unit begins there."""
    letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    starts = ~letter & ((data & 0xC0) != 0x80)
    starts[:1] |= letter[:1]
    starts[1:] |= letter[1:] & ~letter[:-1]
    return starts


def _place(starts: np.ndarray, number: int) -> int:
    """Where the unit of this number, from 0, begins; the end for one past the last."""
    for i in range(0, len(starts), BLOCK):
        here = np.count_nonzero(starts[i : i + BLOCK])
        if number < here:
            return i + int(np.flatnonzero(starts[i : i + BLOCK])[number])
        number -= here
    return len(starts)


def _three(data: np.ndarray, draws: tuple[int, int], units: bool) -> tuple[int, list[int], list[int]]:
    """Number of units, and both cuts in bytes and in characters."""
    wide = WideCharacters.of(data)
    if units:
        starts = unit_starts(data)
        n = int(np.count_nonzero(starts))
        at = [_place(starts, cut) for cut in sorted(draw % (n + 1) for draw in draws)]
        return n, at, [wide.character(byte) for byte in at]
    n = wide.character(len(data))
    places = sorted(draw % (n + 1) for draw in draws)
    return n, [wide.byte(place) for place in places], places


def _check(marks: tuple[str, str, str]) -> None:
    """Texts put together can only be taken apart if no mark can begin within
    another, or end in what stands before or after it."""
    first = {mark[:1] for mark in marks}
    if len(set(marks)) < 3 or len(first) > 1 or "" in first or any(mark.count(mark[0]) > 1 for mark in marks):
        raise ValueError("marks must differ and begin with one character that they hold nowhere else")
    if any(a != b and a.startswith(b) for a in marks for b in marks):
        raise ValueError("no mark may begin with another")


def fill_in_middle(
    text: Column,
    key: Column,
    seed: int = 1,
    units: bool = True,
    cut: int = CUT,
    suffix_first: int = SUFFIX_FIRST,
    marks: tuple[str, str, str] = MARKS,
) -> Column:
    """A struct column with the text for training.

    ``units`` counts its units, or its characters if ``units`` is false.
    ``form`` says how ``output`` is built: ``plain`` is the text as it was,
    ``psm`` holds prefix, suffix and middle, ``spm`` suffix, prefix and middle,
    each after its mark. ``prefix_chars`` and ``middle_chars`` are their lengths
    in characters, null for plain texts.

    Cuts and form are drawn from a digest of ``seed`` and ``key``, so a row gets
    the same ones in every run; rows of equal keys share them, and a null key
    counts as an empty one. An empty or null text and one that holds a mark stay
    plain.
    """
    _check(marks)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    prefix_mark, suffix_mark, middle_mark = (mark.encode() for mark in marks)

    def made(data: bytes, first: int, second: int, third: int, fourth: int) -> tuple:
        n, (a, b), (prefix, end) = _three(np.frombuffer(data, np.uint8), (first, second), units)
        if not data or third % 100 >= cut or any(mark in data for mark in (prefix_mark, suffix_mark, middle_mark)):
            return n, PLAIN, None, None, data
        start, rest = prefix_mark + data[:a], suffix_mark + data[b:]
        swapped = fourth % 100 < suffix_first
        whole = b"".join([*((rest, start) if swapped else (start, rest)), middle_mark, data[a:b]])
        return n, SUFFIX_FIRST_FORM if swapped else PREFIX_FIRST_FORM, prefix, end - prefix, whole

    @F.arrow_udf(RESULT)
    def transform(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        for texts, *numbers in batches:
            rows = [made(*row) for row in zip(utf8(texts), *(n.to_pylist() for n in numbers), strict=True)]
            found = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            found[-1] = found[-1].cast(pa.string())
            yield pa.StructArray.from_arrays(found, ["units", "form", "prefix_chars", "middle_chars", "output"])

    return transform(text, *draws)


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    _check(marks)
    parts = F.split(output, "|".join(re.escape(mark) for mark in marks), -1)
    order = F.when(form == PREFIX_FIRST_FORM, F.array(F.lit(1), F.lit(3), F.lit(2))).otherwise(F.array(F.lit(2), F.lit(3), F.lit(1)))
    return F.when(form == PLAIN, output).otherwise(F.array_join(F.transform(order, lambda i: F.get(parts, i)), ""))
