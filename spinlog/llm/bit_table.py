"""Sets of hashes as constant bit tables, tested by built-in column functions."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, functions as F


class BitTable:
    """A Bloom filter held as one array constant.

    ``hashes`` is a table with one column of 64-bit hashes; ``bits_each`` bits are set
    aside for each of them. The table is summed up on the executors, so the driver gets
    at most ``bits_each`` bits per member.
    """

    def __init__(self, hashes: DataFrame, size: int, bits_each: int = 64, probes: int = 4):
        self.log_bits = max(10, (max(1, size) * bits_each - 1).bit_length())
        self.probes = probes
        (name,) = hashes.columns
        slots = hashes.select(F.explode(F.array(*[self._slot(F.col(name), k) for k in range(probes)])).alias("slot"))
        words = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).collect()
        table = [0] * (1 << (self.log_bits - 6))
        for row in words:
            table[row["at"]] = row["bits"]
        self.constant = F.from_json(F.lit(json.dumps(table)), "array<bigint>")

    def _slot(self, h: Column, probe: int) -> Column:
        """The probe's own stretch of the hash."""
        first = probe * (64 - self.log_bits) // max(1, self.probes - 1)
        return F.shiftrightunsigned(h, first).bitwiseAND((1 << self.log_bits) - 1)

    def may_contain(self, h: Column) -> Column:
        """True for every member, and for few others."""
        out = F.lit(True)
        for probe in range(self.probes):
            slot = self._slot(h, probe)
            word = F.get(self.constant, F.shiftright(slot, 6).cast("int"))
            out = out & (F.getbit(word, slot.bitwiseAND(63).cast("int")) == 1)
        return out


def terms(text: Column) -> Column:
    """Lower-case runs of letters and digits. Null gives none."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")
