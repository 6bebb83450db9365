"""Two small synthetic datasets (ratings and reviews) and their hand-computed expected reports."""

from pathlib import Path
from types import SimpleNamespace

from tests.support import write_text

INPUT_FILES = {
    "movies": """\
1,Harbor Lights (2001),Drama|Romance
2,Long Road, The (1999),Drama| Action
10,Old Cut (1990),Horror
10,Paper Kites (2010),Comedy|Comedy|
3,Untagged (2005),
4
""",
    "users": "1,M,18\n2,f,19\n3,F,35\n4,m,36\n5,M,50\n6,F,51\n7,X,-1\n8,M,40\n8,F,n/a\n",
    "ratings_1": """\
UserID,MovieID,Rating
1,10,2.5,ignored
2,10,5.0
3,10,4.0
4,10,5.0
5,10,3.5
1,1,3.0
6,1,3.5
7,1,3.0
99,1,3.0
1,3,5.0
1,2,4.5
1,55,
""",
    "ratings_2": "1,2,4.5\n 2 , 2 , 4.0\n6,2,5.0\n8,2,2.0\n2,77,2.0\n3,88,bad\n",
    "stopwords": "và\n RẤT\nkhách sạn\n",
    "reviews": """\
1;Phòng RẤT sạch và đẹp, phòng rộng!;HYGIENE;ROOMS;positive
1;Phòng RẤT sạch và đẹp, phòng rộng!;OVERALL;HOTEL; Positive
2;Khách sạn cũ,ồn 2/10;OVERALL;HOTEL;NEGATIVE;extra
3;rất 123 !!!;OVERALL;STAFF;negative
4;wifi ok;STANDARD;BAR;neutral
5;giá tốt;;ROOMS;positive
6;giá cao;PRICES;;negative
7;thiếu cột;OVERALL;HOTEL;
8;view đẹp;OVERALL;HOTEL;positive
""",
}

EXPECTED_CLEANED_LINES = [
    "1;phòng sạch đẹp phòng rộng;HYGIENE;ROOMS;positive",
    "1;phòng sạch đẹp phòng rộng;OVERALL;HOTEL; Positive",
    "2;khách sạn cũồn;OVERALL;HOTEL;NEGATIVE;extra",
    "3;;OVERALL;STAFF;negative",
    "4;wifi ok;STANDARD;BAR;neutral",
    "5;giá tốt;;ROOMS;positive",
    "6;giá cao;PRICES;;negative",
    "8;view đẹp;OVERALL;HOTEL;positive",
]

EXPECTED_RATING_REPORTS = {
    "movie": [
        "Harbor Lights (2001)\tAverageRating: 3.13 (TotalRatings: 4)",
        "Paper Kites (2010)\tAverageRating: 4.00 (TotalRatings: 5)",
        "Long Road\tAverageRating: 4.00 (TotalRatings: 5)",
        "Untagged (2005)\tAverageRating: 5.00 (TotalRatings: 1)",
        "Unknown Movie (77)\tAverageRating: 2.00 (TotalRatings: 1)",
        "--- KẾT QUẢ ĐẶC BIỆT ---\tPaper Kites (2010) is the highest rated movie"
        " with an average rating of 4.00 among movies with at least 5 ratings.",
    ],
    "genre": [
        "Action\tAverageRating: 4.00 (TotalRatings: 5)",
        "Comedy\tAverageRating: 4.00 (TotalRatings: 10)",
        "Drama\tAverageRating: 3.61 (TotalRatings: 9)",
        "Romance\tAverageRating: 3.13 (TotalRatings: 4)",
    ],
    "gender": [
        "Harbor Lights (2001)\tMale_Avg: 3.00, Female_Avg: 3.50",
        "Paper Kites (2010)\tMale_Avg: 3.67, Female_Avg: 4.50",
        "Long Road, The (1999)\tMale_Avg: 4.50, Female_Avg: 3.67",
        "Unknown Movie (3)\tMale_Avg: 5.00, Female_Avg: 0.00",
        "Unknown Movie (77)\tMale_Avg: 0.00, Female_Avg: 2.00",
        "Unknown Movie (88)\tMale_Avg: 0.00, Female_Avg: 0.00",
        "Unknown Movie (MovieID)\tMale_Avg: 0.00, Female_Avg: 0.00",
    ],
    "age": [
        "Harbor Lights (2001)\t[0-18: 3.00, 18-35: 0.00, 35-50: 0.00, 50+: 3.50]",
        "Paper Kites (2010)\t[0-18: 2.50, 18-35: 4.50, 35-50: 4.25, 50+: 0.00]",
        "Long Road, The (1999)\t[0-18: 4.50, 18-35: 4.00, 35-50: 2.00, 50+: 5.00]",
        "Unknown Movie (3)\t[0-18: 5.00, 18-35: 0.00, 35-50: 0.00, 50+: 0.00]",
        "Unknown Movie (77)\t[0-18: 0.00, 18-35: 2.00, 35-50: 0.00, 50+: 0.00]",
        "Unknown Movie (88)\t[0-18: 0.00, 18-35: 0.00, 35-50: 0.00, 50+: 0.00]",
        "Unknown Movie (MovieID)\t[0-18: 0.00, 18-35: 0.00, 35-50: 0.00, 50+: 0.00]",
    ],
}

EXPECTED_REVIEW_REPORTS = {
    "stats": [
        "[Khía cạnh] BAR\t1",
        "[Khía cạnh] HOTEL\t3",
        "[Khía cạnh] ROOMS\t2",
        "[Khía cạnh] STAFF\t1",
        "[Phân loại] HYGIENE\t1",
        "[Phân loại] OVERALL\t4",
        "[Phân loại] PRICES\t1",
        "[Phân loại] STANDARD\t1",
    ],
    "aspects": [
        "HOTEL\t-> Positive: 2, Negative: 1",
        "ROOMS\t-> Positive: 2, Negative: 0",
        "STAFF\t-> Positive: 0, Negative: 1",
        "-" * 41 + "\t",
        "[KẾT QUẢ] Khía cạnh TÍCH CỰC nhất:\tHOTEL (2 lượt)",
        "[KẾT QUẢ] Khía cạnh TIÊU CỰC nhất:\tHOTEL (1 lượt)",
    ],
    "sentiment_words": [
        "[Phân loại: HYGIENE] - Cảm xúc POSITIVE\t-> Top 5 từ: phòng(2), rộng(1), sạch(1), đẹp(1)",
        "[Phân loại: OVERALL] - Cảm xúc NEGATIVE\t-> Top 5 từ: cũồn(1), khách(1), sạn(1)",
        "[Phân loại: OVERALL] - Cảm xúc POSITIVE\t-> Top 5 từ:"
        " phòng(2), đẹp(2), rộng(1), sạch(1), view(1)",
        "[Phân loại: PRICES] - Cảm xúc NEGATIVE\t-> Top 5 từ: cao(1), giá(1)",
    ],
    "category_words": [
        "[Phân loại: HYGIENE]\t-> 5 từ liên quan nhất: phòng(2), rộng(1), sạch(1), đẹp(1)",
        "[Phân loại: OVERALL]\t-> 5 từ liên quan nhất:"
        " phòng(2), đẹp(2), cũồn(1), khách(1), rộng(1)",
        "[Phân loại: PRICES]\t-> 5 từ liên quan nhất: cao(1), giá(1)",
        "[Phân loại: STANDARD]\t-> 5 từ liên quan nhất: ok(1), wifi(1)",
    ],
}


def write_input_files(directory: Path) -> SimpleNamespace:
    paths = {
        name: write_text(directory / f"{name}.txt", text)
        for name, text in INPUT_FILES.items()
    }
    return SimpleNamespace(**paths, ratings=[paths["ratings_1"], paths["ratings_2"]])
