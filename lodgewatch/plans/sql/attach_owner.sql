-- Cleaned owner of the whole parcel (smallest parcel id) at each listing's address.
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
, p as (
    select street_number, street_name, min(parcel_id) as parcel_id, arg_min({'o': owner_name}, parcel_id).o as owner_raw
    from parcels where unit is null group by 1, 2
)
select r.id, p.parcel_id, regexp_replace(
        array_to_string(list_transform(
            regexp_extract_all(
                regexp_replace(
                    regexp_replace(
                        regexp_replace(p.owner_raw, '(.+) & .+', '\1', 'g'),
                        '([\p{L}\p{N}_]+), ([\p{L}\p{N}_]+ [\p{L}\p{N}_]{2,}) ([\p{L}\p{N}_]+), ([\p{L}\p{N}_]+ [\p{L}\p{N}_]{2,})', '\1, \2', 'g'),
                    '^([\p{L}\p{N}_]+), ([\p{L}\p{N}_]+( [\p{L}\p{N}_]{2,})?)( [A-Z])?(, JR)?$', '\2 \1'),
                '(\p{L}+|\P{L}+)', 1),
            lambda p: case when regexp_matches(p, '^\p{L}') then upper(p[1]) || lower(p[2:]) else p end), ''),
        ' Llc$', ' LLC') as owner_name
from reg r left join p on p.street_number = r.street_number and p.street_name = upper(r.street_name)
