"""DuckDB reference queries used to test the corpus queries that can be expressed in SQL."""

_LOWER_ASCII = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_NORMAL_TEXT = _LOWER_ASCII.format("coalesce(text, '')")
_WORDS = rf"regexp_extract_all({_NORMAL_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

URL_VERDICTS = f"""
with rules (domain, prefix, verdict) as (
    values ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), located as (
    select page_id, split_part(split_part(
        if(contains(url, '://'), substr(url, strpos(url, '://') + 3), ''), '?', 1), '#', 1
    ) as place
    from pages
), parsed as (
    select
        page_id,
        {_LOWER_ASCII.format("split_part(place, '/', 1)")} as host,
        substr(place, length(split_part(place, '/', 1)) + 1) as path
    from located
)
select page_id, host, path, domain || prefix as rule, coalesce(verdict, 'allow') as verdict
from parsed left join rules on ends_with('.' || host, '.' || domain) and starts_with(path, prefix)
qualify row_number() over (partition by page_id order by length(domain || prefix) desc) = 1
"""

BENCHMARK_OVERLAP = f"""
with docs as (
    select doc_id, {_WORDS} as words from documents
), items as (
    select item_id, {_WORDS} as words from benchmark
), windows as (
    select
        item_id,
        least(len(words), 10) as width,
        unnest([
            array_to_string(words[i:i + 9], ' ') for i in range(1, greatest(len(words) - 9, 1) + 1)
        ]) as excerpt
    from items
    where len(words) > 0
), excerpts as (
    select
        doc_id,
        width,
        unnest(range(1, len(words) - width + 2)) as first_word,
        unnest([
            array_to_string(words[i:i + width - 1], ' ') for i in range(1, len(words) - width + 2)
        ]) as excerpt
    from docs join (select distinct width from windows) on width <= len(words)
), hit_words as (
    select doc_id, item_id::varchar as item, unnest(range(first_word, first_word + width)) as word
    from excerpts join windows using (width, excerpt)
), hits as (
    select
        doc_id,
        count(distinct word) as n_hit,
        count(distinct item) as n_items,
        string_agg(distinct item, ',' order by item) as listed
    from hit_words
    group by doc_id
)
select
    doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(n_items, 0) as n_items,
    sha256(coalesce(listed, '')) as items_sha256, hits.n_hit is not null as contaminated
from docs left join hits using (doc_id)
"""

EXACT_DUPLICATES = f"""
select
    doc_id,
    max(doc_id) over copies as keep_id,
    count(*) over copies as group_size,
    doc_id = max(doc_id) over copies as kept,
    sha256(normal) as text_sha256
from (select doc_id, {_NORMAL_TEXT} as normal from documents)
window copies as (partition by normal)
"""

SOURCE_DIVERGENCES = rf"""
with docs as (
    select
        row_number() over () as doc,
        coalesce(lang, '') as lang,
        coalesce(source, '') as source,
        regexp_extract_all({_NORMAL_TEXT}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') as terms
    from documents
), counts as (
    select lang, source, term, count(*) as uses, count(distinct doc) as holders
    from (select doc, lang, source, unnest(terms) as term from docs)
    group by all
), vocabulary as (
    select
        lang,
        term,
        1 + 1000000000 * (sum(uses) + 5) // sum(sum(uses) + 5) over (partition by lang) as q
    from counts
    group by lang, term
    having sum(holders) >= 30
), sources as (
    select distinct lang, source from docs
), shares as (
    select
        lang, source, term, uses, q,
        1 + 1000000000::hugeint * (coalesce(uses, 0) + 5)
            // sum(coalesce(uses, 0) + 5) over (partition by lang, source) as p
    from sources join vocabulary using (lang) left join counts using (lang, source, term)
), distances as (
    select lang, a.source, b.source as item, sum(abs(a.p - b.p)) as value
    from shares a join shares b using (lang, term)
    group by all
), items as (
    select lang, source, 'pair' as part, item, coalesce(value, 0) as value
    from (select lang, a.source, b.source as item from sources a join sources b using (lang))
    left join distances using (lang, source, item)
    where source <> item
    union all
    select lang, source, 'term', term, p - q from shares where uses > 0 and p > q
)
select
    lang, source, part, item, value::bigint as value,
    row_number() over (partition by lang, source, part order by value desc, item)::int as rank
from items
qualify part = 'pair' or rank <= 50
"""

BEST_MATCHES = f"""
with docs as (
    select row_number() over () as doc, doc_id, {_WORDS} as terms from documents
), corpus as (
    select count(*) as n_docs, sum(len(terms)) as n_terms from docs where len(terms) > 0
), asked as (
    select distinct item_id, unnest({_WORDS}) as term from benchmark
), postings as (
    select doc, doc_id, n, term, count(*) as tf, count(*) over (partition by term) as df
    from (select doc, doc_id, len(terms) as n, unnest(terms) as term from docs)
    where term in (select term from asked)
    group by doc, doc_id, n, term
), scores as (
    select
        item_id,
        doc_id,
        sum(
            floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::bigint
            * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * n_docs // n_terms)))
        )::bigint as score
    from asked join postings using (term), corpus
    group by item_id, doc, doc_id
)
select
    item_id,
    row_number() over (partition by item_id order by score desc, doc_id)::int as rank,
    doc_id,
    score
from scores
where score > 0
qualify rank <= 50
"""
