"""Tests that Simple-8b token files round-trip exactly and match a reference decoder and the tokenizers library."""

import mmap
import os
import zlib
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from onefold.llm import (
    TokenFile,
    queries,
    read_token_files,
    simple8b,
    word_encoder,
    write_token_files,
)
from onefold.llm.word_encoder import WordEncoder
from tests.helpers import row_multiset
from tests.llm.corpus import LONG_TEXT, make_docs_df
from tests.test_recovery import losing_shuffle_files

BOUNDARY_VALUES = sorted(
    {max(2**bits - delta, 0) for bits in range(33) for delta in (0, 1, 2)} - {2**32}
)
stretches = st.lists(
    st.tuples(
        st.sampled_from(BOUNDARY_VALUES),
        st.sampled_from([1, 1, 1, 2, 7, 61, 130, 1100]),
    ),
    max_size=25,
)


def tokenizer_path(name="word_bpe_49k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_encoder(name="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def reference_decode(encoded):
    escapes = iter(encoded.escapes.tolist())
    for word in encoded.words.tolist():
        count = int(simple8b.COUNTS[word >> 60])
        width = int(simple8b.WIDTHS[word >> 60])
        for slot in range(count):
            value = word >> slot * width & 2**width - 1
            yield next(escapes) if width and value == 2**width - 1 else value


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(stretches, st.sampled_from(["<u2", "<u4"]), st.data())
def test_round_trips_full_sequences_and_slices(runs, dtype, data):
    ids = np.array(
        [value for value, run_length in runs for _ in range(run_length)], np.uint32
    ).astype(dtype)
    encoded = simple8b.encode(ids)
    assert (
        list(reference_decode(encoded))[: len(ids)]
        == simple8b.decode(encoded, 0, len(ids)).tolist()
        == ids.tolist()
    )
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert simple8b.decode(encoded, start, stop).tolist() == ids[start:stop].tolist()


def test_uses_densest_packing_and_escapes_outliers():
    for selector, width in list(enumerate(simple8b.WIDTHS.tolist()))[3:]:
        encoded = simple8b.encode(
            np.full(1024, min(2**width - 2, 2**32 - 1), np.uint32)
        )
        assert encoded.words[0] >> 60 == selector and not len(encoded.escapes)
    encoded = simple8b.encode(np.array([5] * 10 + [40_000] + [5] * 1013, np.uint16))
    assert simple8b.COUNTS[
        encoded.words[0] >> 60
    ] == 20 and encoded.escapes.tolist() == [40_000]


def test_per_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(word_encoder, "WORDS_PER_MATRIX", 50)
    monkeypatch.delattr(WordEncoder, "_text_by_text")
    rng = Random(3)
    encoder = WordEncoder(None, 1)
    reference_encode = reference_encoder()
    fragments = [
        *" \t\n\x0b\x0c\r\x1c\x85\xa0 \x00aJΣİ'.7中😀́̌가",
        "'s",
        "The",
        "<|endoftext|>",
    ]
    fragments += "é×$=_\u0338"
    for start in range(0, 1200, 120):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)
        ]
        texts += [
            f"{char} a{char * rng.randrange(35)}"
            for char in map(chr, range(start, start + 120))
        ]
        ids, lengths = encoder.encode(pa.array(texts).cast(pa.binary()))
        assert [part.tolist() for part in np.split(ids, lengths.cumsum()[:-1])] == list(
            map(reference_encode, texts)
        )


def test_reads_file_without_spark_and_detects_corruption(spark, tmp_path):
    [entry] = write_token_files(
        make_docs_df(spark, [(7, LONG_TEXT[:50_000])]), str(tmp_path), end_id=70_000
    ).collect()
    ids = [*reference_encoder()(LONG_TEXT[:50_000])[:-1], 70_000]
    path = tmp_path / entry.file
    with path.open("rb") as stream:
        token_file = TokenFile(mmap.mmap(stream.fileno(), 0, access=mmap.ACCESS_READ))
    assert (
        token_file.ids(3000, 5100).tolist() == ids[3000:5100]
        and token_file.ids(-2).tolist() == ids[-2:]
    )
    assert entry.n_bytes == path.stat().st_size < 2 * len(ids)

    # Flip one bit to simulate file corruption.
    content = bytearray(path.read_bytes())
    content[-100] ^= 1
    path.write_bytes(content)
    with pytest.raises(Exception, match=f"{entry.file}: the token file is damaged"):
        read_token_files(spark, str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        write_token_files(make_docs_df(spark, []), str(tmp_path), end_id=1)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, tmp_path, rows):
    assert write_token_files(
        make_docs_df(spark, rows), str(tmp_path), end_id=1
    ).count() == len(rows)
    assert row_multiset(
        read_token_files(spark, str(tmp_path)).drop("token_ids")
    ) == row_multiset([(1, 0, 1)] * len(rows))


def test_sample_corpus_round_trips_despite_shuffle_file_loss(
    spark, data_dir, documents
):
    reference_encode = reference_encoder()
    ids_by_doc = {
        doc_id: np.array(reference_encode(text), "<u4")
        for doc_id, text in sorted(documents.items())
    }
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(ids))
        for (doc_id, ids), offset in zip(ids_by_doc.items(), offsets, strict=False)
    ]
    with losing_shuffle_files(spark):
        assert row_multiset(queries.token_stream(spark, data_dir)) == row_multiset(
            expected
        )
