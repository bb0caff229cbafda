"""Fill-in-the-middle training texts.

A text is cut in two places, and its middle is written last, so that a model
which reads from left to right learns to fill gaps. Cuts fall between whole
characters, words or lines.

The bytes of a batch of texts are classed by what begins there: a character, a
word, a line. A wavelet matrix over the classes counts such boundaries before any
byte, which gives the length of a text in its units, and bisection on the same
counts finds the byte of a cut. All texts of a batch are cut at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.llm.wavelet import WaveletMatrix
from skytrace.llm.words import SPACE_ONLY, text_slices
from skytrace.llm.workers import map_batches

#: Marks of the parts. Texts that contain one stay plain.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: What begins at a byte, as bits of its class.
CHARACTER, WORD, LINE = 1, 2, 4
UNITS = {"character": CHARACTER, "word": WORD, "line": LINE}


def boundary_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The class of each byte of several texts, text i at offsets[i] to offsets[i + 1]."""
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    first = first[:-1]
    after = np.concatenate([np.zeros(1, np.uint8), data[:-1]]) if len(data) else data
    word = (SPACE_ONLY[data] > 0) & (first | (SPACE_ONLY[after] == 0))
    line = first | (after == ord("\n"))
    return ((data & 0xC0) != 0x80) * np.uint8(CHARACTER) + word * np.uint8(WORD) + line * np.uint8(LINE)


def unit_cuts(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray, unit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and its two cuts in units and in bytes.

    A draw d cuts a text of n units after d % (n + 1) of them; `draws` has two
    columns. The units before a cut include what follows them up to the next.
    """
    matrix = WaveletMatrix(boundary_classes(data, offsets), 3)
    classes = tuple(c for c in range(8) if c & unit)
    before = matrix.count(classes, offsets)
    n = np.diff(before)
    cuts = np.sort(draws % (n + 1)[:, None], axis=1)
    start, end = offsets[:-1], offsets[1:]
    places = np.stack([
        np.where(cut > 0, matrix.select(classes, before[:-1] + cut, start, end), start) for cut in cuts.T
    ], axis=1)
    return n, cuts, places


def fill_in_middle(
    docs: DataFrame, unit: str = "character", seed: int = 1, moved_percent: int = 90, suffix_first_percent: int = 20,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per input row: doc_id, n, form, prefix_units, middle_units and output.

    `n` is the length of the text in units. `form` is "psm" (prefix, suffix,
    middle), "spm" (suffix, prefix, middle) or "plain", the text as it is.
    `moved_percent` of the texts have their middle moved, and of these
    `suffix_first_percent` begin with the suffix. Cuts and forms depend on
    `seed` and the id alone, so rows repeated with their id share them.

    Null texts count as empty, and empty texts and texts that contain a mark
    stay plain, with null prefix_units and middle_units. All rows without an id
    draw the same numbers. Columns besides the two named are not read.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when((text == "") | marked | (draws[2] % 100 >= moved_percent), "plain")
        .when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    )
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), form.alias("form"), draws[0].alias("a"), draws[1].alias("b"))
    code = UNITS[unit]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = np.stack([batch.column(name).to_numpy() for name in "ab"], axis=1)
            for rows, data, offsets in text_slices(batch.column("text")):
                n, cuts, places = unit_cuts(data, offsets, draws[rows], code)
                own = batch.slice(rows.start, rows.stop - rows.start)
                forms, whole, outputs = own.column("form").to_pylist(), data.tobytes(), []
                for form, start, (x, y), end in zip(forms, offsets.tolist(), places.tolist(), offsets[1:].tolist()):
                    prefix, middle, suffix = whole[start:x], whole[x:y], whole[y:end]
                    if form == "plain":
                        outputs.append(whole[start:end])
                    elif form == "psm":
                        outputs.append(b"".join((PREFIX.encode(), prefix, SUFFIX.encode(), suffix, MIDDLE.encode(), middle)))
                    else:
                        outputs.append(b"".join((SUFFIX.encode(), suffix, PREFIX.encode(), prefix, MIDDLE.encode(), middle)))
                plain = np.array([form == "plain" for form in forms], bool)
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), pa.array(n), own.column("form"), pa.array(cuts[:, 0], mask=plain),
                     pa.array(cuts[:, 1] - cuts[:, 0], mask=plain), pa.array(outputs, pa.binary()).cast(pa.string())],
                    ["doc_id", "n", "form", "prefix_units", "middle_units", "output"],
                )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, cut, f"doc_id {kind}, n long, form string, prefix_units long, middle_units long, output string")


def restored_text(output: Column, form: Column) -> Column:
    """The text that `fill_in_middle` made `output` of. No mark can arise where parts meet."""
    head, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    between = {"psm": (PREFIX, SUFFIX), "spm": (SUFFIX, PREFIX)}
    first, second = {}, {}
    for name, (opening, next_) in between.items():
        first[name] = F.substring_index(F.substring_index(head, next_, 1), opening, -1)
        second[name] = F.substring_index(head, next_, -1)
    return (
        F.when(form == "psm", F.concat(first["psm"], middle, second["psm"]))
        .when(form == "spm", F.concat(second["spm"], middle, first["spm"])).otherwise(output)
    )
