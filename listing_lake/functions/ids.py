"""Surrogate listing id: the 32-bit Murmur3 hash (seed 42) of the URL's UTF-8 bytes.

Spark's ``hash`` is exactly this function.  Distinct URLs can share an id, so the
lake keys listings by URL and keeps the id only as a column.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def listing_id(url: Column) -> Column:
    return F.hash(url)


def listing_ids_sql(urls_sql: str) -> str:
    """The same hash in DuckDB SQL, for tests: a table ``(url, id)`` for the
    distinct non-NULL ``url`` values of the query ``urls_sql``.

    Blocks of four bytes are read little-endian; each remaining tail byte is
    mixed as a whole block holding that byte sign-extended, before the length
    is folded in and the result finalised.
    """
    mask = "4294967295"
    byte = "('0x' || substr(hx, 2 * ({i}) + 1, 2))::UBIGINT"

    def mix(h, k):
        k1 = f"(({k}) * 3432918353) & {mask}"
        k2 = f"(((({k1}) << 15) | (({k1}) >> 17)) & {mask})"
        k3 = f"((({k2}) * 461845907) & {mask})"
        h1 = f"xor({h}, {k3})"
        h2 = f"(((({h1}) << 13) | (({h1}) >> 19)) & {mask})"
        return f"(((({h2}) * 5) + 3864292196) & {mask})"

    word = " | ".join(f"({byte.format(i=f'4 * j + {b}')} << {8 * b})" for b in range(4))
    tail_byte = byte.format(i="j")
    tail = f"(CASE WHEN {tail_byte} >= 128 THEN {tail_byte} + 4294967040 ELSE {tail_byte} END)"
    # list_reduce starts from the first element, so the running hash is prepended.
    blocks = (f"list_reduce(list_prepend(42::UBIGINT, "
              f"list_transform(range(n // 4), lambda j: {word})), "
              f"lambda h, k: {mix('h', 'k')})")
    hashed = (f"list_reduce(list_prepend({blocks}, "
              f"list_transform(range((n // 4) * 4, n), lambda j: {tail})), "
              f"lambda h, k: {mix('h', 'k')})")
    return f"""
SELECT url,
  (CASE WHEN f5 >= 2147483648 THEN f5::BIGINT - 4294967296 ELSE f5::BIGINT END)::INTEGER AS id
FROM (SELECT url, xor(f4, f4 >> 16) AS f5
FROM (SELECT url, (xor(f2, f2 >> 13) * 3266489909) & {mask} AS f4
FROM (SELECT url, (xor(h, h >> 16) * 2246822507) & {mask} AS f2
FROM (SELECT url, xor({hashed}, n::UBIGINT) AS h
FROM (SELECT url, hex(encode(url)) AS hx, octet_length(encode(url)) AS n
FROM (SELECT DISTINCT url FROM ({urls_sql}) WHERE url IS NOT NULL))))))"""
