"""Segmented driver analysis on Spark.

Finds which discrete features (here: passenger service ratings) best predict a
yes/no outcome (here: satisfaction), over a whole table and within each segment
of it. Every step is a Spark job: current-version selection, labelling,
segment tagging, frequency dictionaries, a reproducible hash split, grouped
logistic-regression and linear-SVM fits, grouped evaluation and ranking.
"""

from segdrivers.schema import RATING_COLUMNS, NINE_SEGMENTS

__all__ = ["RATING_COLUMNS", "NINE_SEGMENTS"]
