"""The feature queries restated in DuckDB SQL over the input tables. Tests hold the two to each other."""

# The fragments below read ``corpus``: entries, of which those marked ``fitted`` decide the weights.
STORED_CORPUS = "corpus AS (SELECT *, true AS fitted FROM courses)"

TERMS = r"""
texts AS (
    SELECT id, lower(concat_ws(' ', title, description)) AS text,
           regexp_replace(text, '[\t-\r ]+$', '') AS trimmed
    FROM corpus
),
terms AS (
    SELECT id, term, count(*) AS term_count
    FROM (SELECT id, unnest(regexp_split_to_array(trimmed, '[\t-\r ]')) AS term
          FROM texts WHERE text = '' OR trimmed <> '')
    WHERE term NOT IN (SELECT lower(word) FROM stop_words) GROUP BY ALL
)"""


def _multiply_uint32(value: str, factor: int) -> str:
    return f"((({value})::UBIGINT * {factor}::UBIGINT) % {2**32}::UBIGINT)"


def _rotate_left_uint32(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 2**bits)} | (({value}) >> {32 - bits}))"


# MurmurHash3 (x86, 32 bits, seed 42) of each term's UTF-8 bytes. The last word is the zero-padded tail.
TERM_HASHES = f"""
term_words AS (
    SELECT term, hex(encode(term)) || '00000000' AS digits,
           [digits[8 * n + 1:8 * n + 8] FOR n IN range(strlen(term) // 4 + 1)] AS chunks,
           [('0x' || c[7:8] || c[5:6] || c[3:4] || c[1:2])::UBIGINT FOR c IN chunks] AS words
    FROM (SELECT DISTINCT term FROM terms)
),
mixed_words AS (
    SELECT term, [{_multiply_uint32(_rotate_left_uint32(_multiply_uint32("w", 0xCC9E2D51), 15), 0x1B873593)} FOR w IN words] AS mixed
    FROM term_words
),
folded_words AS (
    SELECT term, xor(xor(mixed[-1], strlen(term)::UBIGINT), list_reduce(
        list_prepend(42::UBIGINT, mixed[:-2]),
        lambda h, w: {_multiply_uint32(f"{_rotate_left_uint32('xor(h, w)', 13)} * 5 + {0xE6546B64}", 1)})) AS h0
    FROM mixed_words
),
hashes AS (
    SELECT term, {_multiply_uint32("xor(h0, h0 >> 16)", 0x85EBCA6B)} AS h1,
           {_multiply_uint32("xor(h1, h1 >> 13)", 0xC2B2AE35)} AS h2,
           xor(h2, h2 >> 16)::BIGINT AS hash, (hash % 1024)::INT AS bucket
    FROM folded_words
)"""

VECTORS = f"""{TERMS}, {TERM_HASHES},
counts AS (
    SELECT id, bucket, sum(term_count)::BIGINT AS term_count FROM terms JOIN hashes USING (term) GROUP BY ALL
),
idfs AS (
    SELECT bucket::INT AS bucket, count(*) FILTER (fitted) AS doc_freq,
           (SELECT count(*) FROM corpus WHERE fitted) AS entry_count,
           ln((SELECT count(*) + 1 FROM corpus WHERE fitted) / (doc_freq + 1)) AS idf
    FROM range(1024) AS buckets(bucket) LEFT JOIN counts USING (bucket) LEFT JOIN corpus USING (id)
    GROUP BY bucket
),
vectors AS (
    SELECT id, category, bucket, term_count,
           term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY id)) AS weight
    FROM counts JOIN idfs USING (bucket) JOIN corpus USING (id) WHERE idf > 0
)"""

TERM_WEIGHTS = """
term_idfs AS (
    SELECT term, ln((SELECT count(*) + 1 FROM corpus) / (count(*) + 1)) AS idf FROM terms GROUP BY term
)"""

COURSE_TERMS = f"WITH {STORED_CORPUS}, {TERMS} SELECT * FROM terms"

BUCKET_IDF = f"WITH {STORED_CORPUS}, {VECTORS} SELECT * FROM idfs"

COURSE_VECTORS = f"WITH {STORED_CORPUS}, {VECTORS} SELECT id, bucket, term_count, weight FROM vectors"

BUCKET_COLLISIONS = f"""WITH {STORED_CORPUS}, {TERMS}, {TERM_HASHES},
sizes AS (SELECT unnest([1024, 4096, 16384, 65536, 262144]) AS num_buckets),
vocabulary AS (SELECT term, hash, sum(term_count) AS uses FROM terms JOIN hashes USING (term) GROUP BY ALL),
buckets AS (
    SELECT num_buckets, hash % num_buckets, count(*) AS held, sum(uses) - max(uses) AS masked
    FROM vocabulary, sizes GROUP BY ALL
)
SELECT num_buckets, (SELECT count(*) FROM vocabulary) AS distinct_terms, count(held) AS used_buckets,
       coalesce(sum(held) FILTER (held > 1), 0)::BIGINT AS colliding_terms, coalesce(max(held), 0) AS max_terms,
       coalesce(sum(masked), 0)::BIGINT AS masked_occurrences
FROM sizes LEFT JOIN buckets USING (num_buckets) GROUP BY num_buckets"""

CATEGORY_KEYWORDS = f"""WITH {STORED_CORPUS}, {TERMS}, {TERM_WEIGHTS},
weighted AS (
    SELECT category, term, sum(term_count)::BIGINT AS occurrences, occurrences * idf AS weight
    FROM terms JOIN corpus USING (id) JOIN term_idfs USING (term)
    WHERE term <> '' AND category IS NOT NULL GROUP BY category, term, idf
)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY round(weight, 9) DESC, term))::INT AS rank,
       term, occurrences, weight
FROM weighted QUALIFY rank <= 10"""
