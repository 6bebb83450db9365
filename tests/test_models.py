"""Tests for model quality on held-out rows and well-formed output on edge-case rows."""

import random
import re
import unicodedata
from collections import Counter
from itertools import islice
from statistics import fmean

import numpy as np
import pytest

from starsift.cli import main
from starsift.models import factor_search, recommendation
from starsift.models.aspects import AspectTagger
from starsift.models.factor_search import find_top_k_movies
from starsift.models.recommendation import recommend_movies
from starsift.models.sentiment import SentimentModel
from starsift.models.tastes import build_taste_profiles
from starsift.models.topics import TopicModel
from starsift.models.word_vectors import find_nearest_words, train_word_vectors
from starsift.plans import learning
from tests.brute_force import CUTOFF, ReferenceTables, group_by_key, tokens, trim
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    create_df,
    record_calls,
    rows,
    write_warehouse,
)


@pytest.fixture
def learnable(request, data_dir) -> bool:
    """Return whether the dataset has signal to learn; the edge-case tables are random."""
    return request.node.callspec.params["data_dir"] == "sample"


def split(tables):
    dated = [row for row in tables.ratings if row.rated_at]
    return [r for r in dated if r.rated_at < CUTOFF], [
        r for r in dated if r.rated_at >= CUTOFF
    ]


def test_predicted_ratings_beat_movie_mean_baseline(spark, data_dir, learnable):
    training, held_out = split(ReferenceTables(data_dir))
    result = rows(learning.predict_ratings(spark, data_dir))
    predicted = {(user, movie): value for user, movie, value in result}
    assert sorted(row[:2] for row in result) == sorted(
        {(r.user_id, r.movie_id) for r in held_out}
    )
    assert all(0.5 <= value <= 5 for value in predicted.values())
    if learnable:
        movie_means = group_by_key(
            ((row.movie_id, row.rating) for row in training), fmean
        )
        global_mean = fmean(row.rating for row in training)
        mse = fmean(
            (r.rating - predicted[r.user_id, r.movie_id]) ** 2 for r in held_out
        )
        baseline_mse = fmean(
            (r.rating - movie_means.get(r.movie_id, global_mean)) ** 2 for r in held_out
        )
        assert (mse / baseline_mse) ** 0.5 <= 0.95


def test_held_out_ratings_do_not_leak_into_predictions(spark, odd_dir, tmp_path):
    def perturb_held_out(user, movie, rating, rated_at, delivered_on):
        should_perturb = rated_at and rated_at >= CUTOFF and rating == 5.0
        return user, movie, 0.5 if should_perturb else rating, rated_at, delivered_on

    perturbed_dir = write_warehouse(
        tmp_path,
        ratings=[perturb_held_out(*r) for r in generate_edge_case_tables()["ratings"]],
    )
    expected = rows(learning.predict_ratings(spark, odd_dir))
    assert_rows_equal(learning.predict_ratings(spark, perturbed_dir), expected)


def test_recommendations_are_unrated_personalized_and_near_baseline_hit_rate(
    spark, data_dir, learnable
):
    training, held_out = split(ReferenceTables(data_dir))
    histories = group_by_key((row.user_id, row.movie_id) for row in training)
    rater_counts = Counter(movie for history in histories.values() for movie in history)
    by_popularity = sorted(
        rater_counts, key=lambda movie: (-rater_counts[movie], movie)
    )
    baseline = {
        user: set(islice((movie for movie in by_popularity if movie not in history), 5))
        for user, history in histories.items()
        if 5 <= len(history) < len(by_popularity)
    }
    result = rows(learning.recommend_movies(spark, data_dir))
    ranks = group_by_key(((user, rank) for user, rank, _ in result), sorted)
    recommended = group_by_key((user, movie) for user, _, movie in result)
    assert ranks == {
        user: list(range(1, len(movies) + 1)) for user, movies in baseline.items()
    }
    assert all(
        len(recommended[user] - histories[user]) == len(baseline[user])
        for user in baseline
    )
    if learnable:
        held_out_movies = group_by_key((row.user_id, row.movie_id) for row in held_out)
        hits, baseline_hits = (
            sum(
                bool(movies & held_out_movies.get(user, set()))
                for user, movies in movies_by_user.items()
            )
            for movies_by_user in (recommended, baseline)
        )
        assert hits >= 0.9 * baseline_hits
        assert (
            fmean(recommended[user] != baseline[user] for user in recommended) >= 0.25
        )


def test_recommendations_fall_back_to_popularity_when_no_audiences_overlap(spark):
    ratings = [("a", movie, 3.0) for movie in "12345"] + [
        ("b", "9", 1.0),
        ("c", "9", 1.0),
    ]
    recommended = recommend_movies(
        create_df(spark, "ratings", [*ratings, ("b", "8", 1.0)])
    )
    assert rows(recommended) == [("a", 1, "9"), ("a", 2, "8")]


@pytest.fixture
def fitted_factors(monkeypatch):
    """Return a function that yields the user and movie factors of the most recent ALS fit."""
    models, original_fit = [], recommendation.ALS.fit

    def fit_and_record(*args):
        models.append(original_fit(*args))
        return models[-1]

    monkeypatch.setattr(recommendation.ALS, "fit", fit_and_record)
    return lambda: (
        np.array([features for _, features in sorted(factors.collect())])
        for factors in (models[-1].userFactors, models[-1].itemFactors)
    )


@pytest.mark.parametrize("page", [4, 1024])
def test_recommendations_are_exact_top_k_of_unrated_movies(
    spark, monkeypatch, fitted_factors, page
):
    rng = random.Random(0)
    movie_clusters = [range(start, start + 50) for start in range(0, 200, 50)]
    histories = [
        rng.sample(movie_clusters[user % 4], rng.randint(5, 40)) for user in range(80)
    ]
    ratings = [
        (f"{u:03}", f"{m:03}", 3.0)
        for u, history in enumerate(histories)
        for m in history
    ]
    monkeypatch.setattr(recommendation, "_PAGE", page)
    result = rows(recommend_movies(create_df(spark, "ratings", ratings)))

    rater_counts = Counter(movie for history in histories for movie in history)
    by_popularity = sorted(
        rater_counts, key=lambda movie: (-rater_counts[movie], movie)
    )
    user_factors, movie_factors = fitted_factors()
    scores = 0.3 * user_factors @ movie_factors.T + [
        rater_counts[movie] / len(histories) for movie in by_popularity
    ]
    expected = []
    for user, history in enumerate(histories):
        unrated = [
            by_popularity[i]
            for i in np.argsort(-scores[user], kind="stable")
            if by_popularity[i] not in history
        ]
        expected += [
            (f"{user:03}", rank, f"{m:03}") for rank, m in enumerate(unrated[:5], 1)
        ]
    assert result == expected


def test_top_k_search_prunes_most_movies_when_popularity_is_uniform(
    spark, fitted_factors
):
    rng = np.random.default_rng(0)
    n_users = 3000
    n_movies = 8000
    is_rated = np.zeros((n_users, n_movies), bool)
    for movie in range(n_movies):
        is_rated[rng.choice(n_users, 10, replace=False), movie] = True
    ratings = [
        (f"{user:04}", f"{movie:04}", 3.0) for user, movie in np.argwhere(is_rated)
    ]
    result = rows(recommend_movies(create_df(spark, "ratings", ratings), min_movies=1))

    user_factors, movie_factors = fitted_factors()
    scores = np.where(is_rated, -np.inf, user_factors @ movie_factors.T)
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    assert [int(movie) for *_, movie in result] == expected.ravel().tolist()
    top_k = find_top_k_movies(user_factors, movie_factors, is_rated, 5)
    assert (top_k.movies == expected).all() and top_k.n_scored < 0.15 * is_rated.size


@pytest.mark.parametrize("has_niche", [False, True])
def test_full_page_is_searched_only_if_tail_can_enter_top_k(monkeypatch, has_niche):
    rng = np.random.default_rng(0)
    n_users = 50
    n_movies = 4000
    user_factors = rng.random((n_users, 4))
    movie_factors = rng.random((n_movies, 4)) / np.arange(1, n_movies + 1)[:, None]
    user_factors[::2, 3], movie_factors[-1, 3] = 0, 100 * has_niche
    is_rated = rng.random((n_users, n_movies)) < 0.1
    leaf_split_calls = record_calls(monkeypatch, factor_search, "_leaves")
    top_k = find_top_k_movies(user_factors, movie_factors, is_rated, 5)
    scores = np.where(is_rated, -np.inf, user_factors @ movie_factors.T)
    assert (top_k.movies == np.argsort(-scores, axis=1, kind="stable")[:, :5]).all()
    assert any(len(movies) == n_movies for movies, _ in leaf_split_calls) == has_niche


def test_empty_ratings_return_no_recommendations(spark):
    recommended = recommend_movies(create_df(spark, "ratings", []))
    assert recommended.dtypes == [
        ("user_id", "string"),
        ("place", "int"),
        ("movie_id", "string"),
    ]
    assert recommended.isEmpty()


def test_taste_clusters_have_low_within_cluster_variance(spark, data_dir, learnable):
    tables = ReferenceTables(data_dir)
    histories = group_by_key((row.user_id, row.movie_id) for row in tables.ratings)
    genre_counts = {
        u: Counter(g for m in histories[u] for g in tables.genres[m]) for u in histories
    }
    result = rows(learning.rater_taste_clusters(spark, data_dir))
    active_users = [
        (user, len(history)) for user, history in histories.items() if len(history) >= 5
    ]
    assert sorted(row[:2] for row in result) == sorted(
        row for row in active_users if genre_counts[row[0]]
    )
    if learnable:
        genres = set().union(*genre_counts.values())
        points = np.array(
            [
                [genre_counts[u][g] / genre_counts[u].total() for g in genres]
                for u, *_ in result
            ]
        )
        labels = np.array([row[2] for row in result])
        assert set(labels) == set(range(8))
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(8)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == labels).mean() >= 0.95
        total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
        assert ((points - centroids[labels]) ** 2).sum() <= 0.65 * total_sum_of_squares


def test_taste_profiles_have_one_dimension_per_genre(spark):
    movies = create_df(
        spark, "movies", [(n, str(n), None, [f"genre {n:03}"]) for n in range(300)]
    )
    ratings = create_df(
        spark, "ratings", [(str(n // 5), str(n), 3.0) for n in range(300)]
    )
    profiles = {
        int(row.user_id): row.profile
        for row in build_taste_profiles(ratings, movies).collect()
    }
    expected = np.eye(60).repeat(5, axis=1) / 5
    assert (
        np.array([profiles[user].toArray() for user in range(60)]) == expected
    ).all()


def test_sentiment_classifier_meets_macro_recall_threshold(spark, data_dir, learnable):
    unseen = [
        row
        for row in ReferenceTables(data_dir).reviews
        if not trim(row.sentiment) or (row.posted_at and row.posted_at >= CUTOFF)
    ]
    result = rows(learning.classify_sentiment(spark, data_dir))
    assert sorted(row[0] for row in result) == [row.row_no for row in unseen]
    assert all(
        0 <= p <= 1 and (label == "positive") == (p >= 0.5) for _, label, p in result
    )
    predicted = {row_no: (label, p) for row_no, label, p in result}
    predictions_by_input = group_by_key(
        ((r.comment_text, r.aspect, r.category), predicted[r.row_no]) for r in unseen
    )
    assert all(len(predictions) == 1 for predictions in predictions_by_input.values())
    if learnable:
        label_pairs = (
            (trim(row.sentiment).lower(), predicted[row.row_no][0]) for row in unseen
        )
        confusion = group_by_key(label_pairs, Counter)
        recalls = [
            confusion[label][label] / confusion[label].total()
            for label in ("positive", "negative")
        ]
        assert fmean(recalls) >= 0.75


def test_sentiment_model_trains_on_single_class_data(spark):
    reviews = create_df(
        spark, "reviews", [{"comment_text": "rất sạch", "sentiment": "positive"}] * 3
    )
    scored = SentimentModel.fit(reviews).predict(reviews)
    assert {row.predicted_sentiment for row in scored.collect()} == {"positive"}


def test_aspect_tags_meet_micro_f1_threshold(spark, data_dir, learnable):
    keyed_rows = (
        (r.review_id, r)
        for r in ReferenceTables(data_dir).reviews
        if r.review_id is not None
    )
    reviews = {
        key: records
        for key, records in group_by_key(keyed_rows, list).items()
        if records[0].posted_at
    }
    aspects = {
        key: {trim(row.aspect) for row in records} - {""}
        for key, records in reviews.items()
    }
    held_out_ids = sorted(
        key for key, records in reviews.items() if records[0].posted_at >= CUTOFF
    )
    training_aspects = set().union(
        *[aspects[key] for key in reviews.keys() - held_out_ids]
    )
    result = rows(learning.tag_review_aspects(spark, data_dir))
    assert sorted(key for key, _ in result) == held_out_ids
    assert all(
        tags == sorted(training_aspects.intersection(tags)) for _, tags in result
    )
    predictions_by_input = group_by_key(
        (reviews[key][0].comment_text, tuple(tags)) for key, tags in result
    )
    assert all(len(predictions) == 1 for predictions in predictions_by_input.values())
    if learnable:
        label_pairs = [
            (aspects[key], set(tags)) for key, tags in result if aspects[key]
        ]
        true_positives = sum(len(truth & tags) for truth, tags in label_pairs)
        assert (
            2
            * true_positives
            / sum(len(truth) + len(tags) for truth, tags in label_pairs)
            >= 0.7
        )


def test_selected_clauses_contain_label_keywords(spark, data_dir, learnable):
    tables = ReferenceTables(data_dir)
    labelled = {
        r.row_no: r for r in tables.reviews if trim(r.aspect) and trim(r.category)
    }
    labels = {
        key: list(enumerate(map(trim, (r.aspect, r.category))))
        for key, r in labelled.items()
    }
    word_sets = {
        key: set(tables.words(row.comment_text)) for key, row in labelled.items()
    }
    word_counts, label_counts = (
        Counter(x for xs in mapping.values() for x in xs)
        for mapping in (word_sets, labels)
    )
    joint_counts = Counter(
        (label, word)
        for key in labelled
        for label in labels[key]
        for word in word_sets[key]
    )
    label_keywords = {
        (label, word)
        for (label, word), n in joint_counts.items()
        if n
        >= max(
            20,
            label_counts[label] / 50,
            3 * label_counts[label] * word_counts[word] / len(labelled),
        )
    }

    result = rows(learning.opinion_clauses(spark, data_dir))
    hits = []
    assert sorted(row[0] for row in result) == sorted(labelled)
    for key, clause_no, text in result:
        segments = re.split(r"[\n.,;!?]", labelled[key].comment_text or "")
        clauses = dict(enumerate(filter(None, map(trim, segments)), start=1))
        assert (
            text == clauses[clause_no] if clauses else (clause_no, text) == (None, None)
        )
        keyword_clause_nos = [
            position
            for position, clause in clauses.items()
            if any(
                (label, word) in label_keywords
                for label in labels[key]
                for word in tokens(clause)
            )
        ]
        hits += [clause_no in keyword_clause_nos] if keyword_clause_nos else []
    selections = ((labelled[key], key, clause_no) for key, clause_no, _ in result)
    predictions_by_input = group_by_key(
        ((r.comment_text, r.sentiment, *labels[key]), n) for r, key, n in selections
    )
    assert all(len(clause_nos) == 1 for clause_nos in predictions_by_input.values())
    if learnable:
        assert fmean(hits) >= 0.85


def test_accents_are_restored_from_unaccented_text_only(spark, data_dir, learnable):
    def strip_accents(text):
        return (
            unicodedata.normalize("NFD", text.replace("đ", "d"))
            .encode("ascii", "ignore")
            .decode()
        )

    texts = (
        (row, " ".join(tokens(row.comment_text)))
        for row in ReferenceTables(data_dir).reviews
    )
    originals = {
        row.row_no: text
        for row, text in texts
        if (text and text.isascii()) or (row.posted_at and row.posted_at >= CUTOFF)
    }
    result = rows(learning.restore_accents(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(originals)
    assert all(
        strip_accents(originals[key]) == unaccented == strip_accents(restored)
        for key, unaccented, restored in result
    )
    assert all(
        len(predictions) == 1
        for predictions in group_by_key(row[1:] for row in result).values()
    )
    if learnable:
        accented_pairs = [
            (originals[key], text)
            for key, _, text in result
            if not originals[key].isascii()
        ]
        assert (
            fmean(
                a == b for pair in accented_pairs for a, b in zip(*map(str.split, pair))
            )
            >= 0.93
        )


def test_aspect_tagger_falls_back_to_highest_confidence_term(spark):
    lexicon = [
        ("giường", "BEDROOMS", 0.9),
        ("lễ tân", "STAFF", 0.85),
        ("êm", "STAFF", 0.6),
    ]
    tagger = AspectTagger(
        create_df(spark, "term string, aspect string, confidence double", lexicon)
    )
    comments = [("1", "Giường êm"), ("2", "êm"), ("3", "giường,Lễ Tân"), ("4", None)]
    tags = tagger.predict(
        create_df(spark, "review_id string, comment_text string", comments)
    )
    expected = {"1": ["BEDROOMS"], "2": ["STAFF"], "3": ["BEDROOMS", "STAFF"], "4": []}
    assert dict(rows(tags)) == expected


@pytest.mark.parametrize(
    "plan, command, table",
    [
        (learning.predict_ratings, "score-ratings", "ratings"),
        (learning.classify_sentiment, "score-sentiment", "reviews"),
        (learning.tag_review_aspects, "score-aspects", "reviews"),
        (learning.restore_accents, "score-accents", "reviews"),
    ],
)
def test_saved_model_reproduces_training_time_predictions(
    spark, odd_dir, tmp_path, plan, command, table
):
    model_path = str(tmp_path / "model")
    output_path = str(tmp_path / "scored")
    original_df = plan(spark, odd_dir, model_path)
    assert main([command, model_path, f"{odd_dir}/{table}.parquet", output_path]) == 0
    rescored_df = spark.read.parquet(output_path).select(*original_df.columns)
    assert not original_df.isEmpty() and original_df.subtract(rescored_df).isEmpty()


def test_topic_model_recovers_synthetic_topics_in_unseen_comments(spark, tmp_path):
    rng = random.Random(3)
    themes = [["phòng", "giường", "gối", "chăn"], ["phở", "cơm", "bún", "chè"]]
    comments = [(n % 2, rng.choices(themes[n % 2], k=12)) for n in range(300)]
    training, unseen = (
        create_df(spark, "theme int, words array<string>", subset)
        for subset in (comments[:280], comments[280:])
    )
    TopicModel.fit(training, n_topics=2).save(tmp_path / "model")
    model = TopicModel.load(spark, str(tmp_path / "model"))
    top_words = dict(rows(model.leading_words(k=4)))
    dominant_topics = rows(
        model.mixes(unseen).filter("share > 0.8").select("theme", "topic_no")
    )
    assert len(dominant_topics) == 20
    assert all(
        set(top_words[topic]) == set(themes[theme]) for theme, topic in dominant_topics
    )


def test_topic_model_trains_on_all_reviews_and_words_of_large_vocabulary(spark):
    comments = [
        (n, [f"w{n}-{position}" for position in range(30)]) for n in range(2000)
    ]
    documents = create_df(spark, "review int, words array<string>", comments)
    model = TopicModel.fit(
        documents, n_topics=2, n_buckets=1 << 18, n_batches=3, passes=1
    )
    buckets = model.vocabulary.toArrow()["bucket"].to_numpy()
    bucket_weights = model.weights.sum(axis=1)
    assert (
        len(buckets) == 60_000
        and bucket_weights[buckets].min() > np.delete(bucket_weights, buckets).max()
    )
    share_totals = model.mixes(documents).groupBy("review").sum("share")
    assert_rows_equal(share_totals, [(n, 1.0) for n in range(2000)])
    assert len(model.leading_words()._jdf.queryExecution().toString()) < 50_000


def test_topic_shares_sum_to_one_for_every_nonempty_review(spark, odd_dir, tmp_path):
    tables = ReferenceTables(odd_dir)
    comments = {row.review_id: row.comment_text for row in reversed(tables.reviews)}
    nonempty_ids = {
        key for key, text in comments.items() if key is not None and tables.words(text)
    }
    result = rows(learning.review_topics(spark, odd_dir, str(tmp_path / "model")))
    assert TopicModel.load(spark, str(tmp_path / "model")).leading_words().count() == 10
    share_totals = group_by_key(((key, share) for key, _, share, _ in result), sum)
    assert share_totals == pytest.approx(dict.fromkeys(nonempty_ids, 1.0))
    assert len(result) == 10 * len(nonempty_ids) and all(row[3] for row in result)


def test_interchangeable_words_are_mutual_nearest_neighbours(spark):
    rng = random.Random(4)
    synonym_pairs = [
        ("không", "ko"),
        ("phòng", "phong"),
        ("được", "dc"),
        ("sạch", "sach"),
    ]
    comments = [
        " ".join([letter + rng.choice("abcde"), word, letter + rng.choice("vwxyz")])
        for letter, pair in zip("bcdg", synonym_pairs)
        for word in pair * 100
    ]
    comments += ["ca phònh cv", "cb phònh cw", "lẻ loi"]
    reviews = create_df(
        spark, "reviews", [{"comment_text": text} for text in [*comments, None, "!"]]
    )
    vectors = train_word_vectors(reviews, create_df(spark, "stopwords", []))
    result = sorted(rows(find_nearest_words(vectors, k=2)))
    nearest = group_by_key(
        ((word, other) for word, _, other, _ in result if other != "phònh"), list
    )
    assert all((nearest[a][0], nearest[b][0]) == (b, a) for a, b in synonym_pairs)
    assert set(nearest["phònh"]) == {"phòng", "phong"}
    assert set(nearest) == set(" ".join(comments).split())


def test_approximate_nearest_neighbour_search_has_high_recall(spark):
    rng = np.random.default_rng(5)
    points = np.repeat(rng.normal(size=(100, 32)), 8, axis=0)
    points += rng.normal(scale=0.6, size=points.shape)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    cosines = points @ points.T
    true_pairs = {
        (a, b) for a, row in enumerate(cosines) for b in np.argsort(-row)[1:6]
    }
    vectors = [(str(index), point) for index, point in enumerate(points.tolist())]
    result = rows(
        find_nearest_words(
            create_df(spark, "word string, vector array<double>", vectors)
        )
    )
    assert all(
        cosine == pytest.approx(cosines[int(a), int(b)]) for a, _, b, cosine in result
    )
    assert len(true_pairs & {(int(a), int(b)) for a, _, b, _ in result}) >= 0.95 * len(
        true_pairs
    )


def test_related_words_are_well_formed_on_edge_case_rows(spark, odd_dir, tmp_path):
    result = rows(learning.related_words(spark, odd_dir, str(tmp_path / "vectors")))
    assert 5 * spark.read.parquet(str(tmp_path / "vectors")).count() == len(result)
    assert result and all(
        a != b and abs(cosine) <= 1.000001 for a, _, b, cosine in result
    )
    ranks = group_by_key(((word, rank) for word, rank, *_ in result), tuple)
    assert set(ranks.values()) == {(1, 2, 3, 4, 5)}


def test_related_words_find_true_neighbours_and_abbreviations_in_sample(
    spark, sample_dir, tmp_path
):
    result = rows(learning.related_words(spark, sample_dir, str(tmp_path / "vectors")))
    nearest = group_by_key((word, other) for word, _, other, _ in result)
    assert "không" in nearest["ko"]

    tables = ReferenceTables(sample_dir)
    comments = [tables.words(row.comment_text) for row in tables.reviews]
    assert set(nearest) == {
        word for words in comments if len(words) > 1 for word in words
    }
    words, vectors = zip(*rows(spark.read.parquet(str(tmp_path / "vectors"))))
    fifth_best_cosine = dict(
        zip(words, np.sort(np.array(vectors) @ np.array(vectors).T)[:, -6])
    )
    n_true_neighbours = sum(
        cosine >= fifth_best_cosine[word] - 1e-9 for word, *_, cosine in result
    )
    assert n_true_neighbours >= 0.95 * 5 * len(words)
