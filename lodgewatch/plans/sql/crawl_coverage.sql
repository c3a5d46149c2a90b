-- Per crawl: pages, quarantined pages, refetched positions, tiles finished and listings seen.
with fr as (
with pages as (
    select distinct page_id, crawl_id, crawl_date, area_id, tile_id, page_no, fetched_at, landed_at, body from search_pages
), parsed as (
    select *,
        json_valid(body) is true as is_json,
        case when json_valid(body) then json_extract(body, '$.data.presentation.staysSearch.results.searchResults') end as sr
    from pages
), typed as (
    select *, coalesce(json_type(sr) = 'ARRAY', false) as readable from parsed
), entries as (
    select page_id, crawl_id, crawl_date, area_id, tile_id, page_no, fetched_at,
        unnest(range(cast(json_array_length(sr) as bigint))) as position,
        unnest(json_extract(sr, '$[*]')) as e
    from typed where readable
), listings as (
    select page_id, cast(position as integer) as position, crawl_id, crawl_date, area_id, tile_id, page_no, fetched_at,
        json_extract_string(e, '$.listing.id') as id,
        json_extract_string(e, '$.listing.city') as city,
        json_extract_string(e, '$.listing.name') as title,
        try_cast(json_extract_string(e, '$.listing.coordinate.latitude') as double) as lat,
        try_cast(json_extract_string(e, '$.listing.coordinate.longitude') as double) as lon,
        json_extract_string(e, '$.listing.roomTypeCategory') as room_type,
        json_extract_string(e, '$.listing.avgRatingLocalized') as rating_text,
        try_cast(regexp_extract(json_extract_string(e, '$.listing.avgRatingLocalized'), '\((\d+)\)$', 1) as bigint) as review_count
    from entries
    where json_type(e, '$.listing') = 'OBJECT'
), reasons as (
    select page_id, crawl_id,
        case
            when not is_json then 'unreadable'
            when not readable then 'no_results'
            when len(list_filter(json_extract(sr, '$[*]'), lambda x: json_type(x, '$.listing') = 'OBJECT'
                and json_extract_string(x, '$.listing.city') is null)) > 0 then 'missing_city'
            when len(list_filter(json_extract(sr, '$[*]'), lambda x: json_type(x, '$.listing') = 'OBJECT'
                and json_extract_string(x, '$.listing.city') = 'Larkford'
                and (json_extract_string(x, '$.listing.id') is null
                    or json_extract_string(x, '$.listing.coordinate.latitude') is null
                    or json_extract_string(x, '$.listing.coordinate.longitude') is null
                    or json_extract_string(x, '$.listing.roomTypeCategory') is null))) > 0 then 'missing_field'
        end as reason
    from typed
)
, grid as (
    select a.area_id, cast(i * a.subdivisions + j as integer) as tile_id
    from search_areas a, unnest(range(a.subdivisions)) r1(i), unnest(range(a.subdivisions)) r2(j)
), stats as (
    select crawl_id, area_id, tile_id, count(*) as pages, max(page_no) as last_page_no,
        arg_max({'c': case when is_json then json_extract_string(body, '$.data.presentation.staysSearch.results.paginationInfo.nextPageCursor') end},
                (page_no, fetched_at, page_id)).c as last_cursor
    from typed group by 1, 2, 3
)
select c.crawl_id, g.area_id, g.tile_id, coalesce(s.pages, 0) as pages, s.last_page_no, s.last_cursor,
    coalesce(s.pages, 0) > 0 and s.last_cursor is null as complete
from (select distinct crawl_id from search_pages) c cross join grid g
left join stats s on s.crawl_id = c.crawl_id and s.area_id = g.area_id and s.tile_id = g.tile_id
),
bad as (
with pages as (
    select distinct page_id, crawl_id, crawl_date, area_id, tile_id, page_no, fetched_at, landed_at, body from search_pages
), parsed as (
    select *,
        json_valid(body) is true as is_json,
        case when json_valid(body) then json_extract(body, '$.data.presentation.staysSearch.results.searchResults') end as sr
    from pages
), typed as (
    select *, coalesce(json_type(sr) = 'ARRAY', false) as readable from parsed
), entries as (
    select page_id, crawl_id, crawl_date, area_id, tile_id, page_no, fetched_at,
        unnest(range(cast(json_array_length(sr) as bigint))) as position,
        unnest(json_extract(sr, '$[*]')) as e
    from typed where readable
), listings as (
    select page_id, cast(position as integer) as position, crawl_id, crawl_date, area_id, tile_id, page_no, fetched_at,
        json_extract_string(e, '$.listing.id') as id,
        json_extract_string(e, '$.listing.city') as city,
        json_extract_string(e, '$.listing.name') as title,
        try_cast(json_extract_string(e, '$.listing.coordinate.latitude') as double) as lat,
        try_cast(json_extract_string(e, '$.listing.coordinate.longitude') as double) as lon,
        json_extract_string(e, '$.listing.roomTypeCategory') as room_type,
        json_extract_string(e, '$.listing.avgRatingLocalized') as rating_text,
        try_cast(regexp_extract(json_extract_string(e, '$.listing.avgRatingLocalized'), '\((\d+)\)$', 1) as bigint) as review_count
    from entries
    where json_type(e, '$.listing') = 'OBJECT'
), reasons as (
    select page_id, crawl_id,
        case
            when not is_json then 'unreadable'
            when not readable then 'no_results'
            when len(list_filter(json_extract(sr, '$[*]'), lambda x: json_type(x, '$.listing') = 'OBJECT'
                and json_extract_string(x, '$.listing.city') is null)) > 0 then 'missing_city'
            when len(list_filter(json_extract(sr, '$[*]'), lambda x: json_type(x, '$.listing') = 'OBJECT'
                and json_extract_string(x, '$.listing.city') = 'Larkford'
                and (json_extract_string(x, '$.listing.id') is null
                    or json_extract_string(x, '$.listing.coordinate.latitude') is null
                    or json_extract_string(x, '$.listing.coordinate.longitude') is null
                    or json_extract_string(x, '$.listing.roomTypeCategory') is null))) > 0 then 'missing_field'
        end as reason
    from typed
)
select page_id, crawl_id, reason from reasons where reason is not null
),
fl as (
with pages as (
    select distinct page_id, crawl_id, crawl_date, area_id, tile_id, page_no, fetched_at, landed_at, body from search_pages
), parsed as (
    select *,
        json_valid(body) is true as is_json,
        case when json_valid(body) then json_extract(body, '$.data.presentation.staysSearch.results.searchResults') end as sr
    from pages
), typed as (
    select *, coalesce(json_type(sr) = 'ARRAY', false) as readable from parsed
), entries as (
    select page_id, crawl_id, crawl_date, area_id, tile_id, page_no, fetched_at,
        unnest(range(cast(json_array_length(sr) as bigint))) as position,
        unnest(json_extract(sr, '$[*]')) as e
    from typed where readable
), listings as (
    select page_id, cast(position as integer) as position, crawl_id, crawl_date, area_id, tile_id, page_no, fetched_at,
        json_extract_string(e, '$.listing.id') as id,
        json_extract_string(e, '$.listing.city') as city,
        json_extract_string(e, '$.listing.name') as title,
        try_cast(json_extract_string(e, '$.listing.coordinate.latitude') as double) as lat,
        try_cast(json_extract_string(e, '$.listing.coordinate.longitude') as double) as lon,
        json_extract_string(e, '$.listing.roomTypeCategory') as room_type,
        json_extract_string(e, '$.listing.avgRatingLocalized') as rating_text,
        try_cast(regexp_extract(json_extract_string(e, '$.listing.avgRatingLocalized'), '\((\d+)\)$', 1) as bigint) as review_count
    from entries
    where json_type(e, '$.listing') = 'OBJECT'
), reasons as (
    select page_id, crawl_id,
        case
            when not is_json then 'unreadable'
            when not readable then 'no_results'
            when len(list_filter(json_extract(sr, '$[*]'), lambda x: json_type(x, '$.listing') = 'OBJECT'
                and json_extract_string(x, '$.listing.city') is null)) > 0 then 'missing_city'
            when len(list_filter(json_extract(sr, '$[*]'), lambda x: json_type(x, '$.listing') = 'OBJECT'
                and json_extract_string(x, '$.listing.city') = 'Larkford'
                and (json_extract_string(x, '$.listing.id') is null
                    or json_extract_string(x, '$.listing.coordinate.latitude') is null
                    or json_extract_string(x, '$.listing.coordinate.longitude') is null
                    or json_extract_string(x, '$.listing.roomTypeCategory') is null))) > 0 then 'missing_field'
        end as reason
    from typed
)
select * from listings
),
obs as (
with pages as (
    select distinct page_id, crawl_id, crawl_date, area_id, tile_id, page_no, fetched_at, landed_at, body from search_pages
), parsed as (
    select *,
        json_valid(body) is true as is_json,
        case when json_valid(body) then json_extract(body, '$.data.presentation.staysSearch.results.searchResults') end as sr
    from pages
), typed as (
    select *, coalesce(json_type(sr) = 'ARRAY', false) as readable from parsed
), entries as (
    select page_id, crawl_id, crawl_date, area_id, tile_id, page_no, fetched_at,
        unnest(range(cast(json_array_length(sr) as bigint))) as position,
        unnest(json_extract(sr, '$[*]')) as e
    from typed where readable
), listings as (
    select page_id, cast(position as integer) as position, crawl_id, crawl_date, area_id, tile_id, page_no, fetched_at,
        json_extract_string(e, '$.listing.id') as id,
        json_extract_string(e, '$.listing.city') as city,
        json_extract_string(e, '$.listing.name') as title,
        try_cast(json_extract_string(e, '$.listing.coordinate.latitude') as double) as lat,
        try_cast(json_extract_string(e, '$.listing.coordinate.longitude') as double) as lon,
        json_extract_string(e, '$.listing.roomTypeCategory') as room_type,
        json_extract_string(e, '$.listing.avgRatingLocalized') as rating_text,
        try_cast(regexp_extract(json_extract_string(e, '$.listing.avgRatingLocalized'), '\((\d+)\)$', 1) as bigint) as review_count
    from entries
    where json_type(e, '$.listing') = 'OBJECT'
), reasons as (
    select page_id, crawl_id,
        case
            when not is_json then 'unreadable'
            when not readable then 'no_results'
            when len(list_filter(json_extract(sr, '$[*]'), lambda x: json_type(x, '$.listing') = 'OBJECT'
                and json_extract_string(x, '$.listing.city') is null)) > 0 then 'missing_city'
            when len(list_filter(json_extract(sr, '$[*]'), lambda x: json_type(x, '$.listing') = 'OBJECT'
                and json_extract_string(x, '$.listing.city') = 'Larkford'
                and (json_extract_string(x, '$.listing.id') is null
                    or json_extract_string(x, '$.listing.coordinate.latitude') is null
                    or json_extract_string(x, '$.listing.coordinate.longitude') is null
                    or json_extract_string(x, '$.listing.roomTypeCategory') is null))) > 0 then 'missing_field'
        end as reason
    from typed
)
, ranked as (
    select l.*, row_number() over (
        partition by l.crawl_id, l.id
        order by l.area_id desc, l.tile_id desc, l.page_no desc, l.fetched_at desc, l.page_id desc, l.position desc
    ) as rn
    from listings l join reasons r using (page_id)
    where r.reason is null and l.city = 'Larkford'
)
select crawl_id, crawl_date, id, lat, lon, room_type as type, title, review_count from ranked where rn = 1
),
pg as (select crawl_id, max(crawl_date) as crawl_date, count(distinct page_id) as pages from search_pages group by 1)
select pg.crawl_id, pg.crawl_date, pg.pages,
    (select count(distinct page_id) from bad where bad.crawl_id = pg.crawl_id) as bad_pages,
    (select count(*) from (select area_id, tile_id, page_no from search_pages s where s.crawl_id = pg.crawl_id
        group by 1, 2, 3 having count(distinct page_id) > 1)) as refetched,
    (select count(*) from fr where fr.crawl_id = pg.crawl_id) as tiles,
    (select count(*) from fr where fr.crawl_id = pg.crawl_id and fr.complete) as tiles_complete,
    (select count(distinct id) from fl where fl.crawl_id = pg.crawl_id and fl.page_id not in (select page_id from bad)) as listings,
    (select count(*) from obs where obs.crawl_id = pg.crawl_id) as city_listings
from pg
