-- Listings that miss a parcel or a permit only because of case or outer spaces.
with reg as (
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
l as (select id, street_number, street_name from reg where street_number is not null and street_name is not null),
wp as (select street_number, street_name from parcels where unit is null),
pm as (select street_number, street_name from permits),
flags as (
    select l.*,
        exists (select 1 from wp where wp.street_number = l.street_number and wp.street_name = upper(l.street_name)) as parcel_exact,
        exists (select 1 from wp where nullif(upper(trim(wp.street_number)), '') = upper(trim(l.street_number))
            and nullif(upper(trim(wp.street_name)), '') = upper(trim(l.street_name))
            and nullif(trim(l.street_number), '') is not null and nullif(trim(l.street_name), '') is not null) as parcel_norm,
        exists (select 1 from pm where nullif(pm.street_number, '') is not null and nullif(pm.street_name, '') is not null
            and pm.street_number = l.street_number and pm.street_name = l.street_name) as permit_exact,
        exists (select 1 from pm where nullif(trim(pm.street_number), '') is not null and nullif(trim(pm.street_name), '') is not null
            and upper(trim(pm.street_number)) = upper(trim(l.street_number)) and upper(trim(pm.street_name)) = upper(trim(l.street_name))) as permit_norm
    from l
)
select * from flags where (parcel_norm and not parcel_exact) or (permit_norm and not permit_exact)
