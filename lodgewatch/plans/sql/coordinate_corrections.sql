-- Stored listings whose coordinates differ from the latest crawl's.
with obs as (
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
reg as (
with t as (
    select
        nullif(id, '') as id, nullif(lat, '') as lat, nullif(lon, '') as lon, nullif(type, '') as type,
        nullif(title, '') as title, nullif(street_number, '') as street_number, nullif(street_name, '') as street_name,
        nullif(approved, '') as approved, nullif(last_seen, '') as last_seen, nullif(review_count, '') as review_count,
        nullif(host_id, '') as host_id, nullif(host_name, '') as host_name, nullif(owner_name, '') as owner_name,
        nullif(count_by_host_id, '') as count_by_host_id, nullif(count_by_owner_name, '') as count_by_owner_name,
        nullif(comments, '') as comments
    from registry
), ranked as (
    select *,
        row_number() over (
            partition by id
            order by
                case when regexp_full_match(last_seen, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then cast(try_strptime(last_seen, '%Y-%m-%d') as date) end desc nulls last,
                id desc nulls last, lat desc nulls last, lon desc nulls last, type desc nulls last, title desc nulls last,
                street_number desc nulls last, street_name desc nulls last, approved desc nulls last, last_seen desc nulls last,
                review_count desc nulls last, host_id desc nulls last, host_name desc nulls last, owner_name desc nulls last,
                count_by_host_id desc nulls last, count_by_owner_name desc nulls last, comments desc nulls last
        ) as rn
    from t
), reg as (
    select
        id,
        case when regexp_full_match(lat, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') then cast(lat as double) end as lat,
        case when regexp_full_match(lon, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') then cast(lon as double) end as lon,
        type, title, street_number, street_name,
        case approved when 'true' then true when 'false' then false end as approved,
        case when regexp_full_match(last_seen, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then cast(try_strptime(last_seen, '%Y-%m-%d') as date) end as last_seen,
        case when regexp_full_match(review_count, '-?[0-9]+(\.0)?') then try_cast(regexp_replace(review_count, '\.0$', '') as bigint) end as review_count,
        host_id, host_name, owner_name,
        case when regexp_full_match(count_by_host_id, '-?[0-9]+(\.0)?') then try_cast(regexp_replace(count_by_host_id, '\.0$', '') as bigint) end as count_by_host_id,
        case when regexp_full_match(count_by_owner_name, '-?[0-9]+(\.0)?') then try_cast(regexp_replace(count_by_owner_name, '\.0$', '') as bigint) end as count_by_owner_name,
        comments
    from ranked where rn = 1
)
select * from reg
),
latest as (select id, arg_max({'lat': lat, 'lon': lon}, (crawl_date, crawl_id)) as c from obs where lat is not null and lon is not null group by 1)
select r.id, r.lat as stored_lat, r.lon as stored_lon, l.c.lat as crawled_lat, l.c.lon as crawled_lon,
    greatest(abs(r.lat - l.c.lat), abs(r.lon - l.c.lon)) as shift_deg, r.street_number is not null as has_address
from reg r join latest l on l.id = r.id
where r.lat is not null and r.lon is not null and (r.lat <> l.c.lat or r.lon <> l.c.lon)
