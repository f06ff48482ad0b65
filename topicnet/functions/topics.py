"""Topic extraction from nested subject-heading lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one flag value that marks a major topic; 'y', ' Y' and null do not.
MAJOR_FLAG = "Y"


def major_topic_names(headings: Column) -> Column:
    """Names of the headings whose descriptor itself is flagged major.

    Heading order and repeats are kept and names are left exactly as
    delivered. A qualifier's flag never makes its heading a major topic, and a
    heading without a descriptor name is skipped. A null list stays null.
    """
    majors = F.filter(
        headings,
        lambda h: (h["descriptor_major"] == F.lit(MAJOR_FLAG)) & h["descriptor_name"].isNotNull(),
    )
    return F.transform(majors, lambda h: h["descriptor_name"])


def qualifier_only_major_positions(headings: Column) -> Column:
    """Headings (with 1-based position) marked major only through a qualifier."""
    indexed = F.transform(headings, lambda h, i: F.struct((i + 1).alias("position"), h.alias("heading")))
    return F.filter(
        indexed,
        lambda x: (F.coalesce(x["heading"]["descriptor_major"] != F.lit(MAJOR_FLAG), F.lit(True)))
        & F.exists(F.coalesce(x["heading"]["qualifiers"], F.array()),
                   lambda q: F.coalesce(q["qualifier_major"] == F.lit(MAJOR_FLAG), F.lit(False))),
    )
