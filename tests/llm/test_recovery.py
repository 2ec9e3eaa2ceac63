"""Tests that operators with shuffles recover from executor loss. All test data is synthetic."""

import pytest

from pedalpost.llm import bpe
from pedalpost.llm.chat import format_conversations
from pedalpost.llm.corpus import get_tokenizer_path
from pedalpost.llm.decontamination import flag_contaminated
from pedalpost.llm.line_chunks import strip_repeated_chunks
from pedalpost.llm.near_duplicates import near_duplicate_groups
from pedalpost.llm.queries import RANK_FILE
from pedalpost.llm.substrings import remove_repeated_passages
from tests.llm.support import documents, generate_text, table
from tests.lost_tasks import assert_stable_after_task_loss


@pytest.fixture
def docs(cluster):
    """Return seven groups of near-duplicate documents whose members differ only in the last line."""
    prefixes = [
        "\n".join(generate_text(10 * group + line, 15) for line in range(8))
        for group in range(7)
    ]
    return documents(
        cluster,
        [(n, f"{prefixes[n % 7]}\n{generate_text(100 + n, 4)}") for n in range(60)],
    )


@pytest.mark.parametrize(
    "operator", [remove_repeated_passages, strip_repeated_chunks, near_duplicate_groups]
)
def test_deduplication_recovers_from_task_loss(docs, operator):
    assert_stable_after_task_loss(operator(docs))


def test_decontamination_recovers_from_task_loss(cluster, docs):
    benchmark = table(
        cluster, "item_id bigint, text string", [(1, generate_text(12, 15))]
    )
    assert_stable_after_task_loss(flag_contaminated(docs, benchmark))


def test_chunked_encoding_recovers_from_task_loss(docs):
    vocabulary = bpe.read_vocabulary(get_tokenizer_path(RANK_FILE))
    assert_stable_after_task_loss(
        bpe.encode_documents(docs, vocabulary, chunk_chars=200, overlap=40)
    )


def test_segmented_formatting_recovers_from_task_loss(cluster):
    rows = [
        (min(turn, 3), turn, "assistant", generate_text(turn, 5)) for turn in range(30)
    ]
    turns = table(cluster, "conv_id bigint, turn int, role string, text string", rows)
    assert_stable_after_task_loss(format_conversations(turns, segment_turns=4))
