"""Token ids of texts, by files of the ``tokenizers`` library."""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .words import coded, ragged, words_of

# A word that ends in one of these marks, after a letter or digit, falls into two parts that are encoded apart.
PUNCTUATED = r"^(?P<stem>.*[\pL\pN])(?P<marks>[.,;:!?]+)$"
# Its small form ends in a combining dot, which belongs to the marks after it.
DOTTED_CAPITAL = r"İ[.,;:!?]+$"
SMALL_LETTERS = "^[a-zß-öø-ÿ]+$"


@cache
def load(path: str):
    """The tokenizer of a file, and one that leaves out the steps which small letters don't need."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, pre_tokenizers

    whole, letters = Tokenizer.from_file(path), Tokenizer.from_file(path)
    letters.normalizer = None
    letters.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return whole, letters


def _joined(parts: list[np.ndarray], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return bounds, np.concatenate(parts) if parts else np.zeros(0, np.uint32)


def _take(bounds: np.ndarray, values: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` named by ``codes``, one after the other."""
    lengths = np.diff(bounds)[codes]
    return _joined([values[ragged(bounds[codes], lengths)]], lengths)


def _encode_parts(parts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    whole, letters = load(path)
    plain = pc.match_substring_regex(parts, SMALL_LETTERS).to_numpy(zero_copy_only=False)
    lengths = np.zeros(len(parts), np.int64)
    found = letters.encode(" ".join(parts.filter(pa.array(plain)).to_pylist()), add_special_tokens=False)
    lengths[plain] = np.bincount(np.array(found.word_ids, np.int64), minlength=int(plain.sum()))
    others = [e.ids for e in whole.encode_batch_fast(parts.filter(pa.array(~plain)).to_pylist(), add_special_tokens=False)]
    lengths[~plain] = [len(ids) for ids in others]
    bounds, ids = _joined([], lengths)[0], np.empty(int(lengths.sum()), np.uint32)
    ids[ragged(bounds[:-1][plain], lengths[plain])] = found.ids
    ids[ragged(bounds[:-1][~plain], lengths[~plain])] = [k for e in others for k in e]
    return bounds, ids


def encode(texts: pa.Array, path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, ``end_id`` after each, and where each text's ids start and end.

    For tokenizers that lower-case and drop white space, such as byte-pair
    encodings with word ends: each distinct word of the batch is encoded once.
    The ids equal those of the whole text.  Null counts as empty.
    """
    bounds, words = words_of(texts)
    codes, distinct = coded(words)
    lowered = pc.ascii_lower(distinct)
    split = pc.extract_regex(lowered, PUNCTUATED)
    whole = pc.or_(pc.match_substring(lowered, "<|"), pc.match_substring_regex(lowered, DOTTED_CAPITAL))
    cut = pc.and_(split.is_valid(), pc.invert(whole)).to_numpy(zero_copy_only=False)
    stems = pc.if_else(pa.array(cut), pc.struct_field(split, "stem"), pc.if_else(pc.match_substring(lowered, "<|"), distinct, lowered))
    marks = pc.struct_field(split, "marks").filter(pa.array(cut))
    part_codes, parts = coded(pa.concat_arrays([stems, marks]))
    counts = 1 + cut.astype(np.int64)
    firsts = np.cumsum(counts) - counts
    of_word = np.empty(int(counts.sum()), np.int64)
    of_word[firsts] = part_codes[: len(distinct)]
    of_word[firsts[cut] + 1] = part_codes[len(distinct) :]
    part_bounds, ids = _take(*_encode_parts(parts, path), of_word)
    word_bounds = np.concatenate([part_bounds[firsts], part_bounds[-1:]])
    text_bounds, ids = _take(word_bounds, ids, codes)
    ends = text_bounds[bounds]
    with_end = np.insert(ids, ends[1:], end_id)
    return ends + np.arange(len(ends)), with_end.astype(np.uint32)
