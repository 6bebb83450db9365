"""End-to-end tests for text report jobs, both standalone and as resumable runs."""

import pytest

from starsift.cli import main
from starsift.jobs import runs
from tests.deliveries import (
    EXPECTED_CLEANED_LINES,
    INPUT_FILES,
    EXPECTED_RATING_REPORTS,
    EXPECTED_REVIEW_REPORTS,
)
from tests.support import read_output_lines, write_text

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def cleaned(tmp_path):
    return write_text(tmp_path / "cleaned.txt", "\n".join(EXPECTED_CLEANED_LINES))


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.mark.parametrize("name", EXPECTED_RATING_REPORTS)
def test_rating_report(delivery, out, name):
    user_args = [delivery.users] if name in ("gender", "age") else []
    assert (
        main([f"{name}-report", delivery.movies, *user_args, *delivery.ratings, out])
        == 0
    )
    assert read_output_lines(out) == EXPECTED_RATING_REPORTS[name]


def test_report_is_independent_of_sharding_and_line_order(delivery, tmp_path, out):
    lines = sorted((INPUT_FILES["ratings_1"] + INPUT_FILES["ratings_2"]).splitlines())
    shards = [
        write_text(tmp_path / f"{n}.txt", "\n".join(lines[n::5])) for n in range(5)
    ]
    assert main(["genre-report", delivery.movies, *shards, out]) == 0
    assert read_output_lines(out) == EXPECTED_RATING_REPORTS["genre"]


def test_footer_respects_min_count(delivery, out):
    assert (
        main(
            [
                "movie-report",
                delivery.movies,
                *delivery.ratings,
                out,
                "--min-count",
                "1",
            ]
        )
        == 0
    )
    assert read_output_lines(out)[-1].endswith(
        "\tUntagged (2005) is the highest rated movie with an average rating of 5.00"
        " among movies with at least 1 ratings."
    )


def test_footer_is_omitted_when_top_movie_has_no_title(delivery, tmp_path, out):
    movies_path = write_text(tmp_path / "movies.txt", "10,,Comedy\n")
    assert main(["movie-report", movies_path, *delivery.ratings, out]) == 0
    assert len(read_output_lines(out)) == len(EXPECTED_RATING_REPORTS["movie"]) - 1


def test_clean_review_files(delivery, out):
    assert main(["clean-review-files", delivery.stopwords, delivery.reviews, out]) == 0
    assert read_output_lines(out) == EXPECTED_CLEANED_LINES


@pytest.mark.parametrize(
    "name, command",
    [
        ("stats", "review-stats-report"),
        ("aspects", "aspect-report"),
        ("sentiment_words", "sentiment-words-report"),
        ("category_words", "category-words-report"),
    ],
)
def test_review_report(cleaned, out, name, command):
    assert main([command, cleaned, out]) == 0
    assert read_output_lines(out) == EXPECTED_REVIEW_REPORTS[name]


def test_aspect_report_is_identical_for_raw_and_cleaned_reviews(delivery, out):
    assert main(["aspect-report", delivery.reviews, out]) == 0
    assert read_output_lines(out) == EXPECTED_REVIEW_REPORTS["aspects"]


def test_frequent_words_are_listed_after_label_counts(cleaned, out):
    assert main(["review-stats-report", cleaned, out, "--threshold", "2"]) == 0
    word_lines = ["[Từ khóa > 2 lần] phòng\t4", "[Từ khóa > 2 lần] đẹp\t3"]
    assert read_output_lines(out) == EXPECTED_REVIEW_REPORTS["stats"] + word_lines


def test_word_reports_sort_by_full_key(tmp_path, out):
    reviews_path = write_text(
        tmp_path / "in.txt", "1;a a b;COST;X;neutral\n2;c;COST&FEES;X;neutral\n"
    )
    assert main(["category-words-report", reviews_path, out, "--k", "1"]) == 0
    assert read_output_lines(out) == [
        "[Phân loại: COST&FEES]\t-> 1 từ liên quan nhất: c(1)",
        "[Phân loại: COST]\t-> 1 từ liên quan nhất: a(2)",
    ]


@pytest.fixture(params=["ratings", "reviews"])
def run(request, spark, delivery):
    """Return a job runner that takes an output root, and the expected lines for each step."""
    if request.param == "ratings":
        job, expected = runs.run_rating_reports, EXPECTED_RATING_REPORTS
        inputs = delivery.movies, delivery.users, delivery.ratings
    else:
        job, expected = runs.run_review_reports, {
            "cleaned": EXPECTED_CLEANED_LINES,
            **EXPECTED_REVIEW_REPORTS,
        }
        inputs = delivery.stopwords, delivery.reviews
    return lambda root, **options: job(spark, *inputs, root, **options), expected


def test_resumed_run_skips_completed_steps_and_runs_the_rest(run, tmp_path):
    run_job, expected = run
    steps = list(expected)

    def interrupt_after_second_step(step):
        if step == steps[1]:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        run_job(tmp_path, after_step=interrupt_after_second_step)
    write_text(tmp_path / f"_{steps[2]}.killed/part-00000", "half a report\n")
    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("part-*")}

    resumed_steps = []
    run_job(tmp_path, after_step=resumed_steps.append)
    assert resumed_steps == steps[2:]
    assert mtimes_before == {path: path.stat().st_mtime_ns for path in mtimes_before}
    assert {step: read_output_lines(tmp_path / step) for step in steps} == expected


def test_run_rejects_incomplete_output_directory(run, tmp_path):
    run_job, expected = run
    first_step_dir = tmp_path / next(iter(expected))
    write_text(first_step_dir / "part-00000", "half a report\n")
    with pytest.raises(FileExistsError, match="incomplete"):
        run_job(tmp_path)
    assert read_output_lines(first_step_dir) == ["half a report"]


def test_run_with_missing_input_writes_nothing(delivery, tmp_path, out):
    missing_path = str(tmp_path / "users.txt")
    assert (
        main(
            [
                "run-rating-reports",
                delivery.movies,
                missing_path,
                *delivery.ratings,
                out,
            ]
        )
        == 1
    )
    assert not list(tmp_path.iterdir())
