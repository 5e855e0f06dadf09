"""Movie recommendations from ratings: a factor model, and a search for each user's best unrated movies.

The model gives every user and every movie a short vector; their product is the rating it expects. The search
compares blocks of users with blocks of movies and keeps only each user's best of a block, so the expected
ratings of all users for all movies never exist at one time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import enrich_with_lookup
from quarry.operators.ranking import top_n_per_group, with_position
from quarry.plans.ratings import latest_ratings
from quarry.session import fresh_path

# Users and movies in a block.
USERS, MOVIES = 2048, 4096


def _numbered(ratings: DataFrame, key: str, name: str) -> DataFrame:
    """Every distinct ``key`` with a number from 0, as the model's ids are 32-bit integers."""
    distinct = ratings.select(key).distinct()
    return with_position(distinct, [F.col(key)], "pos").select(key, (F.col("pos") - 1).cast("int").alias(name))


def _blocks(factors: DataFrame, size: int, block: str, ids: str, vectors: str) -> DataFrame:
    """Model vectors in rows of ``size`` neighbours: the block's number, the ids in it and their vectors."""
    pairs = F.array_sort(F.collect_list(F.struct("id", "features")))
    return factors.groupBy(F.floor(F.col("id") / size).cast("int").alias(block)).agg(pairs.alias("p")).select(
        block, F.col("p.id").alias(ids), F.flatten("p.features").alias(vectors))


def _best_in_blocks(k: int):
    """For each pair of blocks, every user's ``k`` best movies among those not rated."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                users, movies = np.asarray(row.users), np.asarray(row.movies)
                expected = np.reshape(row.user_vectors, (len(users), -1)) @ np.reshape(row.movie_vectors, (len(movies), -1)).T
                expected = expected.astype(np.float64)
                if row.rated is not None:
                    # A rated movie is told by one number: its user's place in the block and its own.
                    place = np.asarray(row.rated, np.int64)
                    expected[np.searchsorted(users, users[0] // USERS * USERS + place // MOVIES),
                             np.searchsorted(movies, movies[0] // MOVIES * MOVIES + place % MOVIES)] = -np.inf
                best = np.argsort(-expected, axis=1, kind="stable")[:, :k]
                rating = np.take_along_axis(expected, best, 1)
                user, _ = np.nonzero(rating > -np.inf)
                yield pd.DataFrame({"user": users[user], "movie": movies[best[rating > -np.inf]], "predicted_rating": rating[rating > -np.inf]})

    return search


def movie_recommendations(ratings: DataFrame, titles: DataFrame, k: int = 10, rank: int = 10, iterations: int = 10) -> DataFrame:
    """(user_id, rank, movie_id, title, predicted_rating): the ``k`` unrated movies that each user is expected to rate highest.

    ``titles`` has (movie_id, title). The model learns from each user's last rating of a movie. Movies with few
    ratings are expected to be rated low, as too little is known about them. Users who rated every movie have no row.
    """
    spark = ratings.sparkSession
    path = fresh_path(spark, "recommendations")
    last = latest_ratings(ratings)
    last.write.parquet(f"{path}/ratings")
    last = spark.read.parquet(f"{path}/ratings")
    users, movies = _numbered(last, "user_id", "user"), _numbered(last, "movie_id", "movie")
    last.join(users, "user_id").join(movies, "movie_id").select("user", "movie", F.col("rating").cast("float")).write.parquet(f"{path}/numbered")
    known = spark.read.parquet(f"{path}/numbered")
    if known.isEmpty():
        return spark.createDataFrame([], "user_id long, rank int, movie_id long, title string, predicted_rating double")
    model = ALS(rank=rank, maxIter=iterations, regParam=0.1, userCol="user", itemCol="movie", ratingCol="rating", seed=0).fit(known)

    n_blocks = movies.count() // MOVIES + 1
    user_blocks = _blocks(model.userFactors, USERS, "user_block", "users", "user_vectors")
    movie_blocks = _blocks(model.itemFactors, MOVIES, "movie_block", "movies", "movie_vectors")
    place = (F.col("user") % USERS) * MOVIES + F.col("movie") % MOVIES
    rated = known.groupBy(F.floor(F.col("user") / USERS).cast("int").alias("user_block"),
                          F.floor(F.col("movie") / MOVIES).cast("int").alias("movie_block")).agg(F.collect_list(place).alias("rated"))
    pairs = user_blocks.withColumn("movie_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).join(
        movie_blocks, "movie_block").join(rated, ["user_block", "movie_block"], "left")
    found = pairs.repartition("user_block", "movie_block").select("users", "user_vectors", "movies", "movie_vectors", "rated").mapInPandas(
        _best_in_blocks(k), "user int, movie int, predicted_rating double")
    best = top_n_per_group(found, ["user"], [F.col("predicted_rating").desc(), F.col("movie")], k, "rank")
    named = enrich_with_lookup(best.join(movies, "movie").join(users, "user"), titles, "movie_id")
    return named.select("user_id", F.col("rank").cast("int"), "movie_id", "title", "predicted_rating")
