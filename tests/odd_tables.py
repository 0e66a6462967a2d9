"""Small test tables containing edge-case rows. All names and texts are synthetic."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

HOT_PRODUCT = 'Kettle, 7" "Deluxe"\nSecond line'
PRODUCTS = [
    "Lamp",
    "lamp",
    "Lamp ",
    "Back\\slash\r\nB",
    "",
    "missing",
    "__MISSING__",
    "東京",
    "\U0001f642",
    "\uffee",
]
BRANDS = ["Acme", "acme", "Acme ", "ÉCLAIR", "éclair", "Ec lair", "missing", "", None]
INVALID_DATES = [
    None,
    "",
    "unknown",
    "2022-02-30",
    "31/12/2022",
    "2022-01-01,2022-01-02",
    "2022-01-01\n",
    "2022-03",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "\u3000",
    "a",
    "a\u00a0b\u2003c",
    "cafe\u0301 CAFÉ",
    "snake_case it's 東京 \U0001f44d ²",
]
SENTIMENT_WORDS = {
    "Negativo": ["broken", "awful", "refund", "Never", "slow"],
    "Neutral": ["okay", "average", "fine", "plain", "slow"],
    "Positivo": ["great", "lovely", "FAST", "sturdy", "fine"],
}
STOP_WORDS = ["the", "is", "it", "a"]

REVIEW_TYPES = {
    "row_no": pa.int64(),
    "did_purchase": pa.bool_(),
    "do_recommend": pa.bool_(),
    "num_helpful": pa.float64(),
    "review_rating": pa.int32(),
}


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    recent_reviews = _reviews(
        rng, 160, [2023, 2024], [*PRODUCTS, "New Toaster"], [*BRANDS, "Newco"]
    )
    recent_reviews = recent_reviews.drop_columns(["did_purchase", "review_id"])
    recent_reviews = recent_reviews.append_column(
        "review_id", pa.array([None] * 157 + [7, 7, 2**53 + 1], pa.int64())
    )
    labels = [rng.choice([*SENTIMENT_WORDS, "Positivo", None]) for _ in range(150)]
    tables = {
        "reviews": _reviews(rng, 600, [2021, 2022, 2023], PRODUCTS, BRANDS),
        "recent_reviews": recent_reviews.append_column(
            "review_channel", pa.array(["web", None] * 80)
        ),
        "labelled_texts": pa.table(
            {
                "row_no": range(0, 300, 2),
                "review_text": [_generate_review_text(rng, label) for label in labels],
                "sentiment": labels,
            }
        ),
        "scored_reference": _generate_scored_table(
            rng, datetime(2023, 10, 1, tzinfo=UTC), accuracy=0.9
        ),
        "scored_current": _generate_scored_table(
            rng, datetime(2024, 1, 1, tzinfo=UTC), accuracy=0.7
        ),
        "risk_scores": _generate_risk_scores(rng),
        "stop_words": pa.table({"word": STOP_WORDS}),
        "review_exports": pa.table(
            {"file_name": ["a.csv"], "csv_text": ["name\nLamp\n"]}
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def make_review_table(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, pa.schema((name, REVIEW_TYPES.get(name, pa.string())) for name in rows[0])
    )


def _generate_review_text(rng: random.Random, sentiment: str | None) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(EDGE_CASE_TEXTS)
    vocabulary = [*SENTIMENT_WORDS.get(sentiment, []), *STOP_WORDS, "kettle,", "lid!"]
    return " ".join(
        rng.choices(vocabulary, k=rng.choice([1, 2, 5, 10, 11, 30, 31, 75, 76, 400]))
    )


def _reviews(
    rng: random.Random,
    num_rows: int,
    years: list[int],
    products: list[str],
    brands: list,
) -> pa.Table:
    rows = []
    for i in range(num_rows - 10):
        product = (
            HOT_PRODUCT
            if i % 3 == 0
            else rng.choice([*products, None, f"Rare {i % 9}"])
        )
        (rating,) = rng.choices(
            [5, 4, 3, 2, 1, 0, 10, None], [60, 20, 5, 4, 5, 1, 1, 4]
        )
        rating = None if product == "lamp" else rating
        date = (
            f"{rng.choice(years)}-{rng.randint(1, 12):02}-{rng.choice([1, 15, 28]):02}"
        )
        timestamp = date + rng.choice(
            ["", "T00:00:00.000Z", "T23:30:00", "T01:00:00+09:00", "T22:15:07.5-05:00"]
        )
        has_invalid_date = product == "Lamp " or rng.random() < 0.06
        sentiment = {1: "Negativo", 2: "Negativo", 3: "Neutral"}.get(rating, "Positivo")
        rows.append(
            {
                "product_id": "constant",
                "date_added": rng.choice([timestamp, None]),
                "date_updated": timestamp if 2024 in years else "unknown",
                "product_name": product,
                "asins": rng.choice(["A1,A2", "A3"]),
                "brand": rng.choice(brands),
                "categories": rng.choice(
                    ["Home", "Home,Garden", None if 2024 in years else "Toys"]
                ),
                "primary_category": rng.choice(
                    ["Home", "home", "Toys", "Tools", "Books", "Pets", "Rare", None]
                ),
                "image_urls": "https://shop.example/" + "x" * rng.randint(0, 60),
                "product_keys": None,
                "manufacturer": rng.choice(brands),
                "manufacturer_number": str(i % 7),
                "review_date": (
                    rng.choice(INVALID_DATES) if has_invalid_date else timestamp
                ),
                "review_date_seen": rng.choice([timestamp, f"{timestamp},{timestamp}"]),
                "did_purchase": None,
                "do_recommend": rng.choice([True, True, False, None]),
                "review_id": rng.choice([None] * 30 + ["7"]),
                "num_helpful": rng.choice(
                    [None] * 8 + [0.0] * 8 + [-1.0, 0.5, 1.0, 2.0, float(i)]
                ),
                "review_rating": rating,
                "review_source_urls": "",
                "review_text": _generate_review_text(rng, sentiment),
                "review_title": rng.choice([None, "", "Nice one", "it"]),
                "username": rng.choice([None, "unknown", "ACME ", f"user{i}"]),
                "source_urls": "https://shop.example",
            }
        )
    rows += rng.choices(rows, k=10)
    row_numbers = rng.sample(range(5 * num_rows), num_rows)
    return make_review_table(
        [{"row_no": row_no, **row} for row_no, row in zip(row_numbers, rows)]
    )


def _generate_scored_table(
    rng: random.Random, start: datetime, accuracy: float
) -> pa.Table:
    rows = []
    for i in range(200):
        target = rng.choice(
            [*SENTIMENT_WORDS, *SENTIMENT_WORDS, "Positivo", "positivo", None]
        )
        predicted = (
            target
            if target in SENTIMENT_WORDS and rng.random() < accuracy
            else rng.choice([*SENTIMENT_WORDS, None])
        )
        scored_at = start + timedelta(
            days=rng.randint(0, 91), minutes=rng.choice([-1, 0])
        )
        confidence = predicted and round(rng.uniform(1 - accuracy, 1), 2)
        rows.append(
            (i // 2, scored_at, rng.choice(PRODUCTS), target, predicted, confidence)
        )
    # Add a month whose only row cannot be evaluated (null prediction) and has a label that appears nowhere else.
    rows.append((999, start + timedelta(days=200), None, "Mixto", None, None))
    column_names = [
        "score_id",
        "scored_at",
        "product_name",
        "target_label",
        "predicted_label",
        "confidence",
    ]
    return pa.table(list(map(list, zip(*rows))), column_names)


def _generate_risk_scores(rng: random.Random) -> pa.Table:
    rows = []
    for case_id in range(120):
        outcome, fold = rng.choice([0, 0, 0, 0, 1, None, 2]), rng.choice(
            [1, 2, 3, None]
        )
        signal = 0.3 * (outcome == 1)
        base_score = round(rng.uniform(0, 0.7) + signal, 2)
        run_scores = {
            "base": base_score,
            "twin": base_score,
            "sharp": round(rng.uniform(0.2, 0.58) + signal, 2),
            "timid": 0.1,
        }
        run_scores |= {"patchy": rng.choice([None, 0.5, 0.57, 0.29, 1.0])} | (
            {"one_class": 0.6} if outcome == 0 else {}
        )
        run_scores |= {"untested": 0.35} if fold else {"test_only": base_score}
        rows += [
            (case_id, run_name, fold, outcome, probability)
            for run_name, probability in run_scores.items()
        ]
    column_types = {
        "case_id": pa.int64(),
        "run_name": pa.string(),
        "fold": pa.int32(),
        "outcome": pa.int32(),
    }
    return pa.table(
        list(map(list, zip(*rows, *rows[:9]))),
        schema=pa.schema(column_types | {"probability": pa.float64()}),
    )
