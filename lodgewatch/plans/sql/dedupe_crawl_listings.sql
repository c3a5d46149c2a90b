-- One Larkford observation per listing and crawl from valid pages; the last arrival wins.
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
