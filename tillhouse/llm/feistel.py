"""A keyed permutation of mixed-radix numbers, implemented as a column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.frames import let

ROUNDS = 10


def permute(
    digits: Column, radices: Column, secret: Column, inverse: bool = False
) -> Column:
    """Apply a keyed, format-preserving bijection to an array of `digits`, each less than its entry in `radices`.

    This is an alternating Feistel network whose halves are the even and odd positions. Each round adds a SHA-256
    hash of `secret` and the other half to every digit of one half, modulo that digit's radix. It therefore
    supports any length, and every output digit stays within its radix.
    """
    rounds = (
        F.sequence(F.lit(ROUNDS - 1), F.lit(0))
        if inverse
        else F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    )

    def apply_round(state: Column, round_idx: Column) -> Column:
        def shift_half(seed: Column) -> Column:
            def shift_digit(digit: Column, position: Column) -> Column:
                offset = F.conv(
                    F.substring(F.sha2(F.concat_ws("|", seed, position), 256), 1, 15),
                    16,
                    10,
                ).cast("bigint")
                shifted_digit = F.pmod(
                    digit - offset if inverse else digit + offset, radices[position]
                ).cast("int")
                return F.when(position % 2 == round_idx % 2, shifted_digit).otherwise(
                    digit
                )

            return F.transform(state, shift_digit)

        other_half = F.filter(
            state, lambda _, position: position % 2 != round_idx % 2
        ).cast("array<string>")
        return let(
            F.concat_ws("|", secret, F.size(state), round_idx, other_half), shift_half
        )

    return F.aggregate(rounds, digits.cast("array<int>"), apply_round)
