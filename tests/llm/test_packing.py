import cProfile
import itertools
import zlib
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.helpers import (
    create_documents_df,
    generate_text,
    table,
    get_tokenizer_path,
)
from tillroll.llm import packing, queries, tokens
from tillroll.llm.mixture import Mixture
from tillroll.llm.packing import assemble_sequences, pack_documents

UNITS_PER_TOKEN = 1 << 16
EDGE_CASE_STRINGS = [
    "a",
    "É",
    "ß",
    "é",
    "́",
    "İ",
    "Σ",
    "'s",
    "'",
    ".",
    "!)",
    "7",
    "語",
    "🙂",
    "×",
]
EDGE_CASE_STRINGS += [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
    " ",
    "\0",
    "<|endoftext|>",
    "word",
]


def sequential_round_robin(sizes, weights, window) -> list[int]:
    """Run deficit round robin sequentially and return the queue index of each output token."""
    remaining = list(sizes)
    deficits = [0] * len(sizes)
    stream = []
    is_active = None
    while any(remaining):
        if is_active != [size > 0 for size in remaining]:
            is_active = [size > 0 for size in remaining]
            active_weights = np.where(is_active, weights, 0.0)
            quanta = np.ceil(
                active_weights / active_weights.sum() * window * UNITS_PER_TOKEN
            ).astype(int)
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            num_tokens = min(deficits[queue] // UNITS_PER_TOKEN, remaining[queue])
            deficits[queue] -= num_tokens * UNITS_PER_TOKEN
            remaining[queue] -= num_tokens
            stream += [queue] * num_tokens
    return stream


def assert_valid_packing(
    segments, texts: dict, window: int, tokenizer_file: str = "word_bpe_49k.json"
):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(tokenizer_file)))
    ids_by_doc = defaultdict(list)
    stream_offset = 0
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert (segment.sequence_id, segment.offset) == divmod(stream_offset, window)
        assert 0 < segment.length == len(segment.ids) // 4 <= window - segment.offset
        assert segment.start == len(ids_by_doc[segment.doc_id])
        ids_by_doc[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
        stream_offset += segment.length
    assert all(
        segment.doc_tokens == len(ids_by_doc[segment.doc_id]) for segment in segments
    )
    assert ids_by_doc == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }


@given(
    st.lists(
        st.tuples(st.integers(1, 200), st.floats(0.01, 10)), min_size=1, max_size=5
    ),
    st.integers(1, 40),
)
@settings(deadline=None)
def test_mixture_schedule_matches_sequential_round_robin(queues, window):
    sizes, weights = map(list, zip(*queues))
    stream = sequential_round_robin(sizes, weights, window)

    mixture = Mixture.of(sizes, weights, window)

    for queue, size in enumerate(sizes):
        expected_positions = [
            position
            for position, token_queue in enumerate(stream)
            if token_queue == queue
        ]
        turns = zip(*mixture.turns(queue, size // 2, size))
        actual_positions = {
            first_token + i: position + i
            for first_token, position, count in turns
            for i in range(count)
        }
        assert [
            actual_positions[token] for token in range(size // 2, size)
        ] == expected_positions[size // 2 :]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = get_tokenizer_path(request.param).read_text()
    with mock.patch.object(tokens, "CACHE_SLOTS", 40):
        return tokens.Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@given(
    st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=3), max_size=20).map(
        "".join
    )
)
@settings(max_examples=400, deadline=None)
def test_word_cache_does_not_change_token_ids(encoders, text):
    encoder, tokenizer = encoders
    texts = [text, "", "x" * 24, "x" * 24 + text, "0123456789" * 2]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for _ in range(2):
        assert [
            ids.tolist() for ids in encoder.encode([t.encode() for t in texts])
        ] == expected


def test_encodes_uncached_words_without_per_word_python_calls():
    tokenizer_json = get_tokenizer_path().read_text()
    encoder = tokens.Encoder(tokenizer_json)
    words = list(
        map("".join, itertools.product("Tsé", *["anßeK"] * 4, ["", ",", "?!"]))
    )
    text = " ".join([*words, "it's", "3.14", *words[::7]])

    with cProfile.Profile(builtins=False) as profile:
        (ids,) = encoder.encode([text.encode()])

    assert (
        ids.tolist()
        == Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )
    assert sum(entry.callcount for entry in profile.getstats()) < len(words) / 10


def test_sequences_match_target_mixture_until_source_is_exhausted(spark):
    texts = {doc_id: generate_text(doc_id, 20 + doc_id % 50) for doc_id in range(150)}
    weights = {"source0": 0.6, "source1": 0.3, "source2": 0.1}
    options = {"end_id": 2, "sequence_length": 128, "weights": weights}

    segments = pack_documents(
        create_documents_df(spark, texts), get_tokenizer_path(), **options
    ).collect()

    assert_valid_packing(segments, texts, 128)
    token_counts = Counter()
    for segment in segments:
        token_counts[segment.sequence_id, segment.source] += segment.length
    exhausted_at = max(
        segment.sequence_id for segment in segments if segment.source == "source0"
    )
    assert exhausted_at > 50
    for source, weight in weights.items():
        counts = [
            token_counts[sequence_id, source] for sequence_id in range(exhausted_at)
        ]
        assert max(abs(count - 128 * weight) for count in counts) <= 3
        # Fractional tokens carry over, so rounding error does not accumulate.
        running_totals = enumerate(itertools.accumulate(counts), 1)
        assert (
            max(
                abs(total - 128 * weight * num_sequences)
                for num_sequences, total in running_totals
            )
            <= 3
        )
    repacked_df = pack_documents(
        create_documents_df(spark, texts, partitions=7), get_tokenizer_path(), **options
    )
    assert sorted(repacked_df.collect()) == sorted(segments)


def test_unweighted_null_and_overflow_sources_are_packed_last(spark):
    sources = [None, "a", "b", "c", "d", "wanted"]
    rows = [
        (doc_id, generate_text(doc_id, 30), sources[doc_id % 6]) for doc_id in range(24)
    ]
    docs = table(spark, rows, "doc_id long, text string, source string")
    tokenizer_file = "byte_bpe_50k.json"

    with mock.patch.object(packing, "MAX_QUEUES", 2):
        segments = pack_documents(
            docs,
            get_tokenizer_path(tokenizer_file),
            end_id=2,
            sequence_length=50,
            weights={"wanted": 1},
        ).collect()

    assert_valid_packing(segments, {row[0]: row[1] for row in rows}, 50, tokenizer_file)
    sorted_segments = sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    )
    is_weighted = [segment.source == "wanted" for segment in sorted_segments]
    assert is_weighted == sorted(is_weighted, reverse=True)


def test_assembles_segments_in_order_and_pads_only_last_sequence(spark):
    texts = dict(enumerate([None, "", generate_text(1, 3000), generate_text(2, 9)]))
    segments_df = pack_documents(
        create_documents_df(spark, texts),
        get_tokenizer_path(),
        end_id=2,
        sequence_length=512,
    )

    sequences = sorted(
        assemble_sequences(segments_df, pad_id=-1, sequence_length=512).collect()
    )

    sorted_segments = segments_df.orderBy("sequence_id", "offset").collect()
    assert_valid_packing(sorted_segments, texts, 512)
    stream = np.frombuffer(
        b"".join(segment.ids for segment in sorted_segments), "<u4"
    ).tolist()
    assert sum((row.input_ids for row in sequences), []) == stream + [-1] * (
        -len(stream) % 512
    )
    assert sum((row.offsets for row in sequences), []) == [
        segment.offset for segment in sorted_segments
    ]


@pytest.mark.parametrize(
    "empty_texts, ids", [(3, [2, 2, 2] + [0] * 5), (4, [2, 2, 2, 2])]
)
def test_sequence_with_power_of_two_length_is_not_padded(spark, empty_texts, ids):
    docs = create_documents_df(spark, [""] * empty_texts)
    segments_df = pack_documents(
        docs, get_tokenizer_path(), end_id=2, sequence_length=8
    )

    (sequence,) = assemble_sequences(segments_df, pad_id=0, sequence_length=8).collect()

    assert sequence.input_ids == ids


def test_packs_all_sample_tokens_with_valid_checksums(spark, samples):
    path = samples / "sf0.001/documents.parquet"
    input_columns = pq.read_table(path).to_pydict()

    segments = queries.pack_training_documents(spark.read.parquet(str(path))).collect()

    assert_valid_packing(
        segments, dict(zip(input_columns["doc_id"], input_columns["text"])), 4096
    )
    assert all(segment.ids_crc32 == zlib.crc32(segment.ids) for segment in segments)
