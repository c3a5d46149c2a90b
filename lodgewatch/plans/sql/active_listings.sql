-- Refreshed listings marked active when the latest crawl saw them.
with r as (
with m as (select id, lat, lon, type, title, street_number, street_name, approved, last_seen, review_count, host_id, host_name, owner_name, count_by_host_id, count_by_owner_name, comments from (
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
c as (select arg_max(crawl_id, (crawl_date, crawl_id)) as crawl_id, max(crawl_date) as crawl_date from search_pages),
o as (select obs.* from obs join c using (crawl_id))
select coalesce(r.id, o.id) as id,
    case when r.id is not null then r.lat else o.lat end as lat,
    case when r.id is not null then r.lon else o.lon end as lon,
    case when r.id is not null then r.type else o.type end as type,
    case when o.id is not null then o.title else r.title end as title,
    r.street_number, r.street_name, r.approved,
    case when o.id is not null then (select crawl_date from c) else r.last_seen end as last_seen,
    case when o.id is not null then o.review_count else r.review_count end as review_count,
    r.host_id, r.host_name, r.owner_name, r.count_by_host_id, r.count_by_owner_name, r.comments,
    case when r.id is not null and o.id is not null then 'matched' when o.id is not null then 'new' else 'stale' end as change
from reg r full outer join o on o.id = r.id
)),
hosts as (
with d as (
    select distinct detail_id, listing_id, fetched_at, body from detail_pages
), parsed as (
    select detail_id, listing_id, fetched_at,
        coalesce(json_valid(body) and json_type(body, '$.data.presentation.stayProductDetailPage.sections') = 'OBJECT', false) as has_sections,
        case when json_valid(body) then json_extract_string(
            list_filter(json_extract(body, '$.data.presentation.stayProductDetailPage.sections.sbuiData.sectionConfiguration.root.sections[*]'),
                lambda s: json_extract_string(s, '$.sectionId') = 'HOST_OVERVIEW_DEFAULT')[1],
            '$.loggingData.eventData.pdpContext.hostId') end as host_id,
        case when json_valid(body) then json_extract_string(
            list_filter(json_extract(body, '$.data.presentation.stayProductDetailPage.sections.sections[*]'),
                lambda s: json_extract_string(s, '$.sectionId') = 'MEET_YOUR_HOST')[1],
            '$.section.cardData.name') end as host_name
    from d
)
, ranked as (
    select *, row_number() over (partition by listing_id order by fetched_at desc, detail_id desc) as rn from parsed
)
select listing_id, detail_id, fetched_at, host_id, host_name from ranked where rn = 1
),
p as (select distinct street_number, street_name from permits where nullif(street_number, '') is not null and nullif(street_name, '') is not null),
parcel as (
    select street_number, street_name, arg_min({'o': owner_name}, parcel_id).o as owner_raw
    from parcels where unit is null group by 1, 2
),
filled as (
    select m.id, m.lat, m.lon, nullif(m.type, '') as type, nullif(m.title, '') as title,
        nullif(m.street_number, '') as street_number, nullif(m.street_name, '') as street_name, m.last_seen, m.review_count,
        coalesce(nullif(m.host_id, ''), nullif(h.host_id, '')) as host_id,
        coalesce(nullif(m.host_name, ''), nullif(h.host_name, '')) as host_name,
        nullif(m.comments, '') as comments
    from m left join hosts h on h.listing_id = m.id
),
owned as (
    select f.*,
        exists (select 1 from p where p.street_number = f.street_number and p.street_name = f.street_name) as approved,
        nullif(regexp_replace(
        array_to_string(list_transform(
            regexp_extract_all(
                regexp_replace(
                    regexp_replace(
                        regexp_replace(pa.owner_raw, '(.+) & .+', '\1', 'g'),
                        '([\p{L}\p{N}_]+), ([\p{L}\p{N}_]+ [\p{L}\p{N}_]{2,}) ([\p{L}\p{N}_]+), ([\p{L}\p{N}_]+ [\p{L}\p{N}_]{2,})', '\1, \2', 'g'),
                    '^([\p{L}\p{N}_]+), ([\p{L}\p{N}_]+( [\p{L}\p{N}_]{2,})?)( [A-Z])?(, JR)?$', '\2 \1'),
                '(\p{L}+|\P{L}+)', 1),
            lambda p: case when regexp_matches(p, '^\p{L}') then upper(p[1]) || lower(p[2:]) else p end), ''),
        ' Llc$', ' LLC'), '') as owner_name
    from filled f left join parcel pa on pa.street_number = f.street_number and pa.street_name = upper(f.street_name)
)
select id, lat, lon, type, title, street_number, street_name, approved, last_seen, review_count, host_id, host_name, owner_name,
    case when host_id is not null then count(*) over (partition by host_id) end as count_by_host_id,
    case when owner_name is not null then count(*) over (partition by owner_name) end as count_by_owner_name,
    comments
from owned
),
c as (select max(crawl_date) as d from search_pages)
select r.id, r.last_seen, coalesce(r.last_seen = c.d, false) as active, cast(c.d - r.last_seen as integer) as days_since_seen
from r, c
