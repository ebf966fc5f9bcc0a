"""A keyed permutation of mixed-radix numbers, implemented with built-in Spark functions."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    lit,
    pmod,
    sha2,
    transform,
    xxhash64,
)

from cardsieve.llm.corpus import bind_once

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """An alternating Feistel network keyed by ``secret``; set ``inverse`` to decrypt.

    The two halves are the digits at even and odd positions. Each round computes SHA-256 of the key
    and one half, then adds a value derived from the digest to each digit of the other half, modulo
    that digit's radix. The result is therefore format-preserving without cycle walking.

    A digest of the secret appears as a literal in the query plan, so plans and event logs must be
    protected like the secret itself. This is pseudonymisation, not a certified cipher.
    """

    secret: str = field(repr=False)
    inverse: bool = False

    def __post_init__(self) -> None:
        if not self.secret:
            raise ValueError("the secret must not be empty")

    def permute(self, domain: str, digits: Column, radices: Column) -> Column:
        """Apply the permutation for ``domain`` to an array of ``digits``, each below its radix."""
        key = lit(hashlib.sha256(f"{domain}\0{self.secret}".encode()).hexdigest())
        sign = -1 if self.inverse else 1
        rounds = lit(list(range(ROUNDS))[::sign])

        def apply_round(radices: Column, state: Column, round_index: Column) -> Column:
            def shift_digit(digest: Column, digit: Column, i: Column) -> Column:
                shift = pmod(xxhash64(digest, i), radices[i]) * ((i + round_index) % 2)
                return pmod(digit + sign * shift, radices[i]).cast("int")

            fixed_half = F.filter(state, lambda _, i: (i + round_index) % 2 == 0)
            parts = (part.cast("string") for part in (round_index, radices, fixed_half))
            digest = sha2(concat(key, *parts), 256)
            return bind_once(
                digest,
                lambda digest: transform(state, lambda d, i: shift_digit(digest, d, i)),
            )

        def apply_all_rounds(radices: Column) -> Column:
            initial_state = digits.cast("array<int>")
            return aggregate(
                rounds, initial_state, lambda state, n: apply_round(radices, state, n)
            )

        return bind_once(radices, apply_all_rounds)
