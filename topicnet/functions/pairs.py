"""Co-occurring pairs inside one record, generated without a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest label list paired inside one row. A longer list is cut into pieces of
# this many labels; pairs inside a piece come from the row itself, pairs across
# two pieces from a join of the pieces, so no row expands into more than about
# LIST_PIECE**2 / 2 pairs however long a record is.
LIST_PIECE = 512


def position_pairs(topics: Column, left: str = "topic_a", right: str = "topic_b") -> Column:
    """All pairs of list positions i < j, each ordered so that left <= right.

    Pairs are taken by position, so a topic listed twice gives a pair with
    itself (a loop) and inflates its pairs with the others: ``[a, b, b]`` gives
    ``(a, b)`` twice and ``(b, b)`` once. Strings compare by UTF-8 bytes.
    The expression works element-wise on the array, so the pairs of a record
    are produced in the task that holds the record.
    """
    n = F.size(topics)
    return F.flatten(
        F.transform(
            topics,
            lambda x, i: F.transform(
                F.slice(topics, i + 2, n - i - 1),
                lambda y: F.struct(F.least(x, y).alias(left), F.greatest(x, y).alias(right)),
            ),
        )
    )


def cross_pairs(first: Column, second: Column, left: str = "topic_a", right: str = "topic_b") -> Column:
    """Every element of ``first`` paired with every element of ``second``, ordered left <= right.

    These are the position pairs between two pieces of one list: a label that
    appears in both pieces pairs with itself (a loop), as it would in the
    whole list.
    """
    return F.flatten(
        F.transform(
            first,
            lambda x: F.transform(second, lambda y: F.struct(F.least(x, y).alias(left), F.greatest(x, y).alias(right))),
        )
    )


def counted_pairs(labels: Column) -> Column:
    """The position pairs of a list given as its different labels with their counts, each pair once with its number.

    ``labels`` is an array of (topic, cnt) in ascending order of topic. Labels found m and n times make m * n
    pairs, and a label found m times makes m * (m - 1) / 2 loops; so copies cost nothing.
    """
    def pair(x: Column, y: Column, count: Column) -> Column:
        return F.struct(x["topic"].alias("topic_a"), y["topic"].alias("topic_b"), count.alias("cnt"))

    loops = F.transform(F.filter(labels, lambda x: x["cnt"] > 1),
                        lambda x: pair(x, x, F.shiftright(x["cnt"] * (x["cnt"] - 1), 1)))
    others = F.transform(labels, lambda x, i: F.transform(
        F.slice(labels, i + 2, F.size(labels)), lambda y: pair(x, y, x["cnt"] * y["cnt"])))
    return F.concat(loops, F.flatten(others))


def counted_cross_pairs(first: Column, second: Column) -> Column:
    """The pairs between two lists of (topic, cnt) that share no topic, each once with its number."""
    return F.flatten(F.transform(first, lambda x: F.transform(second, lambda y: F.struct(
        F.least(x["topic"], y["topic"]).alias("topic_a"),
        F.greatest(x["topic"], y["topic"]).alias("topic_b"),
        (x["cnt"] * y["cnt"]).alias("cnt")))))


def list_pieces(topics: Column, piece: int = LIST_PIECE) -> Column:
    """The list cut into consecutive pieces of at most ``piece`` labels (one piece when short)."""
    n = F.size(topics)
    count = F.ceil(n / F.lit(piece)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), count - 1), lambda c: F.slice(topics, c * piece + 1, piece))
    return F.when(n <= piece, F.array(topics)).otherwise(cut)
