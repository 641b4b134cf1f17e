from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hashpulse.llm.tokens.encoding import BroadcastTokenizer, vocabulary_path
from hashpulse.llm.tokens.ledger import (
    TokenLedger,
    count_tokens,
    deleted,
    insert_deltas,
    update_deltas,
)
from hashpulse.storage.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, with_clashing_columns

VOCABULARIES = ("byte_bpe_50k", "word_bpe_49k")
RETAINED_ROWS = [
    (1, "Hello there, world", "en", "web"),
    (1, "Hello there, world", "en", "web"),
    (None, None, None, None),
    (3, "", "en", None),
    (4, "many words " * 20_000, "en", "books"),
]
REMOVED_ROWS = [(5, "Guten Tag", "de", "forum")]
OLD = [(6, "bonjour", None, "web")]
NEW = [(6, "Bonjour à tous", "fr", "news")]


def reference_totals(rows: list[tuple]) -> list[tuple]:
    totals = defaultdict(lambda: np.zeros(3, int))
    for name in VOCABULARIES:
        tokenizer = Tokenizer.from_file(vocabulary_path(f"{name}.json"))
        for _, text, lang, source in rows:
            token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
            totals[source, lang, name] += 1, len((text or "").encode()), len(token_ids)
    return [(*key, *sums.tolist()) for key, sums in totals.items()]


@pytest.fixture(scope="module")
def counts(spark):
    tokenizers = [
        BroadcastTokenizer(spark, vocabulary_path(f"{name}.json"))
        for name in VOCABULARIES
    ]

    def compute_counts(rows):
        docs = with_clashing_columns(documents(spark, rows))
        return materialize(count_tokens(docs, tokenizers), "counts")

    return compute_counts


def test_totals_reflect_inserts_deletes_and_updates(spark, counts, tmp_path):
    batches = [
        (
            insert_deltas(counts(RETAINED_ROWS + REMOVED_ROWS + OLD)),
            RETAINED_ROWS + REMOVED_ROWS + OLD,
        ),
        (deleted(counts(REMOVED_ROWS)), RETAINED_ROWS + OLD),
        (insert_deltas(counts([])), RETAINED_ROWS + OLD),
        (update_deltas(counts(OLD), counts(NEW)), RETAINED_ROWS + NEW),
    ]
    for batch_id, (deltas, corpus) in enumerate(batches):
        ledger = TokenLedger(spark, str(tmp_path), snapshot_every=3)
        assert ledger.commit(deltas, batch_id)
        assert not ledger.commit(deltas, batch_id)
        assert_same_rows(ledger.totals(), reference_totals(corpus))
    assert not ledger.commit(batches[0][0], 0)
    assert_same_rows(ledger.totals(as_of=1), reference_totals(RETAINED_ROWS + OLD))
    partitions_read = {
        tuple(path.split("/")[-3:-1]) for path in ledger.totals().inputFiles()
    }
    assert partitions_read == {("snapshots", "batch=2"), ("deltas", "batch=3")}


def test_failed_commit_is_atomic_and_retryable(spark, counts, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    deltas = insert_deltas(counts(REMOVED_ROWS))
    with pytest.raises(Exception, match="lost"):
        ledger.commit(deltas.where("assert_true(n_docs < 0, 'lost') is null"), 7)
    assert ledger.totals().count() == 0
    assert ledger.commit(deltas, 7)
    assert_same_rows(ledger.totals(), reference_totals(REMOVED_ROWS))
    with pytest.raises(ValueError, match="older"):
        ledger.commit(deltas, 6)
