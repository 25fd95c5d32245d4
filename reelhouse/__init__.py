"""reelhouse: a Spark-native warehouse and analytics library for a video-rental chain.

The library turns the chain's normalised operational tables (stores, renters, catalogue,
copies, rentals and payments) into bronze, silver and star-schema layers, answers revenue,
catalogue, loyalty, balance and stock questions, checks data integrity, applies catalogue
change feeds in batch or as a stream, and builds per-film features to train and evaluate
rating classifiers. Every job is a function from DataFrames (or a source location) to a
DataFrame, so Catalyst plans each whole job and nothing is gathered on the driver.
"""

__all__ = ["schema", "session"]
