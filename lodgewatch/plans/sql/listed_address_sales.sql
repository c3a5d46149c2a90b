-- Latest sale since 2000 of every parcel at a listed address, matched on exact text.
select a.id, a.street_name, a.street_number, s.parcel_number, s.sale_id, s.sale_date, s.sale_amount
from (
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
select upper(street_name) as street_name, street_number, min(id) as id, arg_min({'lat': lat, 'lon': lon}, id).lat as lat, arg_min({'lat': lat, 'lon': lon}, id).lon as lon
from reg where lat is not null and lon is not null and street_number is not null and street_name is not null
group by 1, 2
) a
join (
with typed as (
    select
        sale_id,
        nullif(parcel_number, '') as parcel_number,
        case
            when regexp_full_match(sale_date, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}')
                then try_strptime(sale_date || '00', '%Y/%m/%d %H:%M:%S%z')
            when regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                then try_strptime(sale_date || ' 00:00:00+0000', '%Y-%m-%d %H:%M:%S%z')
        end as sale_date,
        sale_amount,
        nullif(street_number, '') as street_number,
        nullif(street_name, '') as street_name
    from parcel_sales
), ranked as (
    select *, row_number() over (
        partition by parcel_number order by sale_date desc nulls last, sale_amount desc nulls last, sale_id
    ) as rn
    from typed
)
select parcel_number, sale_id, sale_date, sale_amount, street_number, street_name
from ranked
where rn = 1 and sale_date >= timestamptz '2000-01-01 00:00:00+00'
) s on s.street_number = a.street_number and s.street_name = a.street_name
