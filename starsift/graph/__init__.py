"""Graph algorithms over users, movies and words, built on DataFrame joins and aggregations."""
