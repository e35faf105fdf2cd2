import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from waterline.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)

ODD_TEXTS = [
    None, "", " \n", "a<|endoftext|>b <|EndOfText|>", "ΑΣ ΑΣ. İx don't, Don't!! É.É é.", "x\x1c, \x1c y\xa0z. …. 12. ½.",
    ".,! ,.a .b. c's 'd e's,", "Long, long words. " * 900, "é e ́",
]


def test_sequences_hold_each_document_whole(spark):
    rows = [(i, text) for i, text in enumerate(ODD_TEXTS)] + [(100 + i, "some more text, " * (i * 7 % 90)) for i in range(200)] + [(None, "a"), (3, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    tokenizer = Tokenizer.from_file(PATH)
    got = packing.pack(docs, PATH, capacity=512, with_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        assert r.length == len(r.ids) // 4 <= 512 and r.ids_crc32 == zlib.crc32(r.ids)
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        if doc_id != 3:
            own = sorted(pieces[doc_id], key=lambda r: r.piece)
            assert [r.start for r in own] == list(range(0, len(ids), 512))
            assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids
    assert len(pieces[3]) == 2
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert len(sequences) <= sum(r.length for r in got) / 512 * 1.03 + 1


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []


@pytest.mark.parametrize("seed", [1, 2])
def test_little_waste(seed):
    lengths = np.minimum(np.random.default_rng(seed).lognormal(6, 1.2, 5000).astype(int) + 1, 4096)
    number, offset = packing.fill_sequences(lengths, 4096)
    filled = np.bincount(number, weights=lengths)
    assert filled.max() <= 4096 and len(filled) <= np.ceil(lengths.sum() / 4096) * 1.01 + 1
