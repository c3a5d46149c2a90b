-- Blank host ids and names filled from each listing's newest detail page.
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
, hranked as (
    select *, row_number() over (partition by listing_id order by fetched_at desc, detail_id desc) as rn from parsed
), hosts as (select listing_id, host_id as f_id, host_name as f_name from hranked where rn = 1),
t as (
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
select r.id, coalesce(r.host_id, h.f_id) as host_id, coalesce(r.host_name, h.f_name) as host_name,
    case
        when r.host_id is null and h.f_id is not null and r.host_name is null and h.f_name is not null then 'both'
        when r.host_id is null and h.f_id is not null then 'id'
        when r.host_name is null and h.f_name is not null then 'name'
        else 'none'
    end as filled
from reg r left join hosts h on h.listing_id = r.id
