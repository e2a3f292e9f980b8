"""Nearest neighbours of all documents against comparing every pair, and scores per category."""

import math
import random

import numpy as np
import pytest
from quarry.plans import text
from quarry.session import cut_lineage
from tests.oracle import assert_same_rows, run_sql


def vectors(seed, count, words):
    """Sparse vectors with common light words and rare heavy ones; some are equal, light ones weigh nothing."""
    rng = random.Random(seed)
    out = {}
    for i in range(count):
        if i > 5 and rng.random() < 0.1:
            out[f"d{i}"] = out[f"d{rng.randrange(i)}"]
            continue
        chosen = {min(int(rng.paretovariate(0.6)) - 1, words - 1) for _ in range(rng.randrange(1, 40))}
        out[f"d{i}"] = {w: 0.0 if w == 0 else rng.random() * math.log(2 + w) for w in chosen}
    return out


@pytest.mark.parametrize("job, sql", [
    (text.category_prediction_quality, text.CATEGORY_PREDICTION_QUALITY_SQL),
    (text.category_keywords, text.CATEGORY_KEYWORDS_SQL),
])
def test_jobs_match_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_same_rows(job(spark, folder), run_sql(folder, sql))
