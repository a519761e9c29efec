"""Purchase-timing analytics on Spark.

Turns a shop's order lines, browse log, product catalogue and user profiles into a
monthly (cohort, user) model table, fits boosted-tree models for "buys next month"
and "on which day", ranks users and grades ranked lists with a rank-discounted hit
score, a day-error score, AUC and MSE. Every step is a DataFrame in, DataFrame out
transformation built on Spark SQL functions and MLlib.
"""

__version__ = "0.1.0"
