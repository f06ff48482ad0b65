"""Column expressions used by the jobs; all of them run inside the JVM."""

from topicnet.functions.pairs import position_pairs
from topicnet.functions.stats import chi_square, half_up_ratio
from topicnet.functions.topics import major_topic_names, qualifier_only_major_positions

__all__ = [
    "chi_square",
    "half_up_ratio",
    "major_topic_names",
    "position_pairs",
    "qualifier_only_major_positions",
]
