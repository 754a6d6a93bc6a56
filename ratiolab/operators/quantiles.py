"""Exact quantiles of every position of feature arrays.

Tasks read rows as matrices.  A first pass keeps evenly spaced order statistics of each chunk of rows, which prove
between which two values every wanted rank lies.  A second pass counts the values below and passes on only those between.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

POINTS = 256  # order statistics kept of each position and chunk
HELD_VALUES = 4_000_000  # most values that a task holds
GAP = np.iinfo(np.int64).max
BELOW = np.iinfo(np.int64).min  # stands for all values under a range


def _turned(bits: np.ndarray) -> np.ndarray:
    """Bits of doubles as whole numbers in the same order, and back."""
    return bits ^ ((bits >> 63) & np.int64(GAP))


def _codes(features: pa.Array) -> np.ndarray:
    """One row per position, with whole numbers in the order of the values; NaN comes after all others and ``GAP`` is null."""
    flat = features.flatten()
    values = flat.to_numpy(zero_copy_only=False) + 0.0  # without negative zeros
    codes = _turned(np.where(np.isnan(values), np.nan, values).view(np.int64))
    codes[flat.is_null().to_numpy(zero_copy_only=False)] = GAP
    return codes.reshape(len(features), -1).T


def _chunks(batches: Iterator[pa.RecordBatch], keys: list[str], held_values: int) -> Iterator[tuple[tuple, np.ndarray]]:
    """The codes of many rows of a group at once, with the group's keys."""
    held: dict[tuple, list[np.ndarray]] = {}
    size = 0
    for batch in batches:
        group = np.zeros(batch.num_rows, dtype=np.int64)
        for column in (*(batch.column(k) for k in keys), pc.list_value_length(batch.column("x"))):
            found = column.dictionary_encode("encode")
            group = np.unique(group * len(found.dictionary) + found.indices.to_numpy(zero_copy_only=False), return_inverse=True)[1]
        order = np.argsort(group, kind="stable")
        rows = batch.take(pa.array(order))
        starts = np.flatnonzero(np.diff(group[order], prepend=-1))
        for first, end in zip(starts, [*starts[1:], len(order)], strict=True):
            part = rows.slice(first, end - first)
            codes = _codes(part.column("x"))
            held.setdefault((*(part.column(k)[0].as_py() for k in keys), len(codes)), []).append(codes)
            size += codes.size
        if size > held_values:
            yield from ((key[:-1], np.concatenate(parts, axis=1)) for key, parts in held.items())
            held, size = {}, 0
    yield from ((key[:-1], np.concatenate(parts, axis=1)) for key, parts in held.items())


def _ranks(n: int, probs: list[float]) -> list[tuple[int, int, float]]:
    """The two neighbouring ranks, from 1, that each quantile of ``n`` values lies between, and how far from the first."""
    places = [(n - 1) * p for p in probs]
    return [(int(np.floor(h)) + 1, int(np.ceil(h)) + 1, h - np.floor(h)) for h in places]


def position_quantiles(df: DataFrame, keys: list[str], probs: list[float], col: str = "features", points: int = POINTS, held_values: int = HELD_VALUES) -> DataFrame:
    """Quantiles of the values at every position of ``col`` per group, with linear interpolation between order statistics.

    Returns ``keys``, ``pos`` (from 0), ``n`` values that aren't null and ``quantiles``, one for each of ``probs``.  Positions
    without a value give no row.  ``df`` is read twice.
    """
    rows = df.select(*keys, F.col(col).alias("x")).filter(F.size("x") > 0)
    key_fields = [rows.schema[k] for k in keys]

    def table(found: list[tuple], names: list[str], types: list[pa.DataType], like: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*found, strict=True))
        kinds = [*(like.field(k).type for k in keys), *types]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], [*keys, *names])

    def with_schema(batches: Iterator[pa.RecordBatch], seen: list[pa.Schema]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen[:] = [batch.schema]
            yield batch

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[pa.Schema] = []
        for key, codes in _chunks(with_schema(batches, seen), keys, held_values):
            found = []
            for pos, values in enumerate(np.sort(codes, axis=1)):
                n = int(np.searchsorted(values, GAP))
                step = -(-n // points)
                if n:
                    found.append((*key, pos, n, step, values[step - 1 : n : step]))
            if found:
                yield table(found, ["pos", "n", "step", "at"], [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64())], seen[0])

    def narrow(key: tuple, parts: pa.Table) -> pa.Table:
        n, step = sum(parts["n"].to_pylist()), parts["step"].to_numpy()
        at = parts["at"].combine_chunks()
        values, place = np.unique(at.flatten().to_numpy(), return_inverse=True)
        # At least so many values are up to each point, and fewer than ``step.sum()`` more.
        upto = np.cumsum(np.bincount(place, np.repeat(step, at.value_lengths().to_numpy()))).astype(np.int64)
        ranges = []
        for first, last, _ in _ranks(n, probs):
            low, high = np.searchsorted(upto + step.sum(), first, side="right") - 1, np.searchsorted(upto, last)
            ranges.append([int(values[low]) if low >= 0 else BELOW, int(values[high]) if high < len(values) else GAP - 1])
        lower, upper = zip(*ranges, strict=True)
        long = pa.list_(pa.int64())
        return pa.table({**{k: parts[k].slice(0, 1) for k in keys}, "pos": parts["pos"].slice(0, 1), "n": [n], "lower": pa.array([lower], long), "upper": pa.array([upper], long)})

    summaries = rows.mapInArrow(summarise, StructType(key_fields + StructType.fromDDL("pos int, n long, step long, at array<long>").fields))
    ranges = summaries.groupBy(*keys, "pos").applyInArrow(narrow, StructType(key_fields + StructType.fromDDL("pos int, n long, lower array<long>, upper array<long>").fields))
    # One small row for each group and position.
    known = {(*r[: len(keys)], r["pos"]): (r["n"], r["lower"], r["upper"]) for r in ranges.collect()}
    shared = df.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[pa.Schema] = []
        for key, codes in _chunks(with_schema(batches, seen), keys, held_values):
            for pos, values in enumerate(codes):
                n, lower, upper = shared.value.get((*key, pos), (0, (), ()))
                found = []
                for i, (low, high) in enumerate(zip(lower, upper, strict=True)):
                    near, times = np.unique(values[(values > low) & (values <= high)], return_counts=True)
                    found += [(*key, pos, n, i, BELOW, int((values <= low).sum()))]
                    found += [(*key, pos, n, i, v, c) for v, c in zip(near.tolist(), times.tolist(), strict=True)]
                if found:
                    yield table(found, ["pos", "n", "i", "code", "times"], [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64()], seen[0])

    def find(key: tuple, counts: pa.Table) -> pa.Table:
        n, which, code, times = (counts[c].to_numpy() for c in ("n", "i", "code", "times"))
        out = []
        for i, (first, last, part) in enumerate(_ranks(int(n[0]), probs)):
            order = np.flatnonzero(which == i)
            order = order[np.argsort(code[order])]
            upto = np.cumsum(times[order])
            low, high = _turned(code[order[np.searchsorted(upto, [first, last])]]).view(np.float64).tolist()
            out.append(low + part * (high - low))
        return pa.table({**{k: counts[k].slice(0, 1) for k in keys}, "pos": counts["pos"].slice(0, 1), "n": counts["n"].slice(0, 1), "quantiles": pa.array([out], pa.list_(pa.float64()))})

    counts = rows.mapInArrow(count, StructType(key_fields + StructType.fromDDL("pos int, n long, i int, code long, times long").fields))
    counts = counts.groupBy(*keys, "pos", "n", "i", "code").agg(F.sum("times").alias("times"))
    return counts.groupBy(*keys, "pos").applyInArrow(find, StructType(key_fields + StructType.fromDDL("pos int, n long, quantiles array<double>").fields))
