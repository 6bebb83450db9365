"""Analyses implemented as DataFrame transformations with typed, unrounded, unordered output.

They share the following input schemas, regardless of source format (text, Parquet, etc.):

``ratings``
    ``user_id, movie_id, rating``, plus ``rated_at`` for time-based analyses. Duplicate rows are
    all counted; rows without a movie ID or a finite rating are ignored.
``movies``, ``users``
    ``movie_id, title, genres`` and ``user_id, gender, age``, with one row per ID.
``reviews``
    ``review_id, comment_text, category, aspect, sentiment``, one row per labelled opinion. The
    aspect is the entity being reviewed and the category is the attribute being evaluated.
``stopwords``
    A stopword list, as returned by ``operators.stopwords.normalize_stopwords``.

IDs are strings and are compared exactly, so ``07`` does not match ``7``.
"""
