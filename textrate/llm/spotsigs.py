"""Document fingerprints from spot signatures.

A spot is a common word; its signature is that word and the chain of content
words after it.  Running text is full of spots, tables and menus are not, so the
set of signatures stands for a document's prose.  Everything here is a column
expression that Spark evaluates itself.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: Very common words of English, French, German and Spanish.
COMMON_WORDS = (
    "a an and are as at be but by for from had has he in is it its not of on or that the they this to was were will with "
    "au avec ce dans des du elle en est et il je la le les ne nous par pas pour que qui se sur un une vous "
    "auf das dem den der die ein eine für ich im ist mit nicht sich sie und von wie zu "
    "al como con del el las lo los más no para pero por su una y"
).split()
#: Content words in a signature.
CHAIN = 2


def spot_signatures(text: Column, common: list[str] = COMMON_WORDS, chain: int = CHAIN) -> Column:
    """Sorted distinct 32-bit hashes of a text's spot signatures.

    Words are runs of letters and digits in lower case.  The start of a text
    counts as a spot, so every text with a content word has a signature.  Null
    texts and texts without a content word have none.
    """
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    words = F.concat(F.lit("^_"), words, F.lit(" "))
    # Tie each common word to the word after it: "over the lazy dog" becomes "over the_lazy dog".
    tied = F.regexp_replace(words, rf"(?<![^ _])({'|'.join(sorted(common, key=len, reverse=True))}) ", "$1_")
    # One pass finds all chains: a spot, its word, and (looking ahead) the words after that one.
    chains = F.regexp_extract_all(
        tied, F.lit(rf"(?<![^ ])(?=[^ ]*_[^ _])(?=([^ ]+(?: +[^ ]+){{0,{chain - 1}}}))"), F.lit(1)
    )
    return F.sort_array(F.array_distinct(F.transform(chains, lambda c: F.hash(F.regexp_replace(c, "(?<= )[^ ]*_", "")))))


def fingerprint(signatures: Column) -> Column:
    """Signatures as one string; equal sets give equal strings."""
    return F.array_join(F.transform(signatures, lambda s: F.hex(F.shiftrightunsigned(F.shiftleft(s.cast("long"), 32), 32))), " ")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two sets of signatures; 1 for two empty sets.

    Similarities under ``least`` come back as 0.  Where the sizes alone rule
    ``least`` out, the sets are not compared.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    exact = common / (small + large - common)
    return (
        F.when(large == 0, 1.0)
        .when(small < least * large, 0.0)
        .otherwise(F.when(exact >= least, exact).otherwise(0.0))
    )
