"""Common table expressions (CTEs) and SQL expressions shared by the queries."""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def _csv_fields(table: str) -> str:
    """Build a subquery that splits well-formed CSV lines in ``table`` into unquoted fields ``f``."""
    return f"""(
        SELECT line_no, list_transform(regexp_extract_all(',' || line, ',{_CSV_FIELD_PATTERN}', 1),
            lambda x: if(x LIKE '"%', replace(x[2:-2], '""', '"'), x)) AS f
        FROM {table} WHERE regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*'))"""


def _parse_integer(expr: str) -> str:
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), try_cast({expr} AS BIGINT), NULL)"


def dot(x: str, y: str) -> str:
    """Return SQL for the dot product of two vectors in double precision."""
    return f"list_dot_product({x}::DOUBLE[], {y}::DOUBLE[])"


def norm(x: str) -> str:
    """Return SQL for a vector's L2 norm at 32-bit precision."""
    return f"sqrt({dot(x, x)})::FLOAT::DOUBLE"


def score(x: str, y: str) -> str:
    """Return SQL for cosine similarity rounded to four decimals (null if either vector is zero)."""
    return _round_score(f"{dot(x, y)} / nullif({norm(x)} * {norm(y)}, 0)")


def _round_score(expr: str) -> str:
    return f"(round({expr}, 4) + 0.0)"


def _with_norm(table: str) -> str:
    """Build a subquery that casts ``v`` to doubles, adds its ``norm`` and drops zero vectors."""
    return f"(SELECT * REPLACE (v::DOUBLE[] AS v), {norm('v')} AS norm FROM {table} WHERE norm > 0)"


def nearest(
    queries: str,
    candidates: str,
    k: int,
    allowed: str = "a.id <> b.id",
    rounded: bool = True,
) -> str:
    """Build the ``nearest`` CTE: the top ``k`` candidates ``b`` for each ``(id, v)`` query ``a``."""
    cosine = "list_dot_product(a.v, b.v) / (a.norm * b.norm)"
    return f"""nearest AS (
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY score DESC, neighbor_id)::INT AS rank,
           neighbor_id, score
    FROM (SELECT a.id, b.id AS neighbor_id, {_round_score(cosine) if rounded else cosine} AS score
          FROM {_with_norm(queries)} AS a JOIN {_with_norm(candidates)} AS b ON {allowed})
    QUALIFY rank <= {k})"""


def ranked_movies(allowed: str = "true") -> str:
    """Build the ``ranked`` CTE: movies ``m`` matching ``allowed``, ranked by score per user ``u``."""
    return f"""ranked AS (
    SELECT user_id, movie_id, score,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS rank
    FROM (SELECT user_id, movie_id, {dot("u.features", "m.features")} AS score
          FROM user_factors AS u, movie_factors AS m WHERE {allowed}))"""


def mean_tag_vectors(cte_name: str, videos: str) -> str:
    """Build a CTE that adds the mean tag vector ``v`` to each ``(id, tags)`` row with a known tag."""
    return f"""{cte_name} AS (
    SELECT id, any_value(tags) AS tags, list(total / len(tags) ORDER BY axis) AS v
    FROM (SELECT id, axis, sum(part) AS total
          FROM (SELECT id, unnest(features)::DOUBLE AS part,
                       generate_subscripts(features, 1) AS axis
                FROM (SELECT id, unnest(tags) AS tag FROM {videos}) JOIN tag_vectors USING (tag))
          GROUP BY ALL) JOIN {videos} USING (id)
    GROUP BY id)"""


def payload(texts: str) -> str:
    """Return SQL that serializes a list of strings as a JSON chat message payload."""
    messages = f"list_transform({texts}, lambda t: {{'type': 'text', 'text': t}})"
    return f"to_json({{'messages': {messages}}})::VARCHAR"


ITEMS = """items AS (
    SELECT * FROM video_crawls
    WHERE item_id IS NOT NULL AND len(tags) > 0
    QUALIFY row_number() OVER (PARTITION BY item_id
        ORDER BY save_date DESC NULLS LAST, created_time DESC NULLS LAST, crawl_id DESC) = 1)"""

DAILY_ITEMS = """daily_items AS (
    SELECT * FROM video_crawls
    WHERE item_id IS NOT NULL AND save_date IS NOT NULL AND len(tags) > 0
    QUALIFY row_number() OVER (PARTITION BY save_date, item_id
        ORDER BY created_time DESC NULLS LAST, crawl_id DESC) = 1)"""

VIDEO_FIELDS = "crawl_id, title, tags, watch, movie_id, duration_s, description"

VECTORS = """vectors AS (
    SELECT id, features::DOUBLE[] AS v FROM item_vectors
    WHERE len(features) = 300 AND len(list_filter(features, lambda x: isfinite(x))) = 300
      AND len(list_filter(features, lambda x: x <> 0)) > 0)"""

CATALOG_VECTORS = f"""{ITEMS}, {VECTORS},
videos AS (SELECT id, v, movie_id FROM vectors JOIN items ON id = item_id)"""

USABLE_RATINGS = """usable AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating))"""

CURRENT_RATINGS = f"""{USABLE_RATINGS},
current_ratings AS (
    SELECT user_id, movie_id, rating, rated_at FROM usable
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
        ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1)"""

ENTRIES = r"""entries AS (
    SELECT id, place::INT AS rank, entry,
           regexp_replace(entry, '--?[0-9]\.[0-9]+(E-[0-9]+)?$', '') AS neighbor_id
    FROM (SELECT id, unnest(sim) AS entry, generate_subscripts(sim, 1) AS place FROM index_docs)
    WHERE entry IS NOT NULL)"""

LINKS = f"""{ENTRIES},
links AS (
    SELECT id, neighbor_id, min(rank) AS rank FROM entries
    WHERE neighbor_id <> id AND neighbor_id IN (SELECT id FROM index_docs)
    GROUP BY ALL)"""

DOCUMENTS = """checked_documents AS (
    SELECT *, CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'body'
                   WHEN user_id IS NULL THEN 'userId'
                   WHEN movie_id IS NULL THEN 'movieId'
                   WHEN rating IS NULL OR NOT isfinite(rating) THEN 'rating' END AS problem
    FROM (
        SELECT doc_id, indexed_at, doc,
               if(json_type(doc, '$.userId') IN ('BIGINT', 'UBIGINT'),
                  try_cast(doc ->> '$.userId' AS BIGINT), NULL) AS user_id,
               if(json_type(doc, '$.movieId') IN ('BIGINT', 'UBIGINT'),
                  try_cast(doc ->> '$.movieId' AS BIGINT), NULL) AS movie_id,
               if(json_type(doc, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
                  try_cast(doc ->> '$.rating' AS FLOAT), NULL) AS rating
        FROM (SELECT *, if(json_valid(body), body, NULL) AS doc FROM rating_docs))),
valid_documents AS (SELECT * FROM checked_documents WHERE problem IS NULL)"""

MESSAGE = "coalesce(title, '') || ' https://videos.example/watch?id=' || item_id"

# Non-zero scores with an absolute value below 0.001 are formatted in scientific notation.
ENTRY = """neighbor_id || '-' || if(score <> 0 AND abs(score) < 0.001,
    round(score * 10000)::INT || '.0E-4', score::VARCHAR)"""

MOVIES = f"""movies AS (
    SELECT {_parse_integer("f[1]")} AS movie_id, f[2] AS title, line_no
    FROM {_csv_fields("movie_lines")}
    WHERE movie_id IS NOT NULL AND title <> ''
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1)"""

GOOD_RATING_LINES = rf"""good_lines AS (
    SELECT line_no, {_parse_integer("f[1]")} AS user_id, {_parse_integer("f[2]")} AS movie_id,
           try_cast(f[3] AS DOUBLE) AS rating
    FROM {_csv_fields("rating_lines")}
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
      AND regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?'))"""

RANKED_FOR_REQUESTERS = ranked_movies("u.user_id IN (SELECT user_id FROM rec_requests)")

EMBEDDED_ITEMS = f"""{ITEMS},
{mean_tag_vectors("embedded", "(SELECT item_id AS id, tags FROM items)")}"""

RANKED_UNSEEN = ranked_movies(
    "NOT EXISTS (SELECT 1 FROM seen WHERE seen.user_id = u.user_id AND seen.movie_id = m.movie_id)"
)

PREDICTION_ERRORS = f"""{USABLE_RATINGS},
errors AS (
    SELECT user_id, received_at, {dot("u.features", "m.features")} - rating AS miss
    FROM usable LEFT JOIN user_factors AS u USING (user_id)
    LEFT JOIN movie_factors AS m USING (movie_id))"""

RATER_COUNTS = f"""{USABLE_RATINGS},
popularity AS (SELECT movie_id, count(DISTINCT user_id) AS raters FROM usable GROUP BY ALL)"""
