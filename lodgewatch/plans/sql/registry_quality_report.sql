-- Blank and unparsable values per stored registry column, duplicates included.
select 'id' as "column", count(*) filter (where nullif(id, '') is null) as blank, 0 as unparsable,
    (select coalesce(sum(n), 0) from (select count(*) as n from registry group by id having count(*) > 1)) as duplicate_ids
from registry
union all
select 'lat' as "column", count(*) filter (where nullif(lat, '') is null) as blank, count(*) filter (where nullif(lat, '') is not null and not regexp_full_match(lat, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) as unparsable,
    (select coalesce(sum(n), 0) from (select count(*) as n from registry group by id having count(*) > 1)) as duplicate_ids
from registry
union all
select 'lon' as "column", count(*) filter (where nullif(lon, '') is null) as blank, count(*) filter (where nullif(lon, '') is not null and not regexp_full_match(lon, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) as unparsable,
    (select coalesce(sum(n), 0) from (select count(*) as n from registry group by id having count(*) > 1)) as duplicate_ids
from registry
union all
select 'type' as "column", count(*) filter (where nullif(type, '') is null) as blank, 0 as unparsable,
    (select coalesce(sum(n), 0) from (select count(*) as n from registry group by id having count(*) > 1)) as duplicate_ids
from registry
union all
select 'title' as "column", count(*) filter (where nullif(title, '') is null) as blank, 0 as unparsable,
    (select coalesce(sum(n), 0) from (select count(*) as n from registry group by id having count(*) > 1)) as duplicate_ids
from registry
union all
select 'street_number' as "column", count(*) filter (where nullif(street_number, '') is null) as blank, 0 as unparsable,
    (select coalesce(sum(n), 0) from (select count(*) as n from registry group by id having count(*) > 1)) as duplicate_ids
from registry
union all
select 'street_name' as "column", count(*) filter (where nullif(street_name, '') is null) as blank, 0 as unparsable,
    (select coalesce(sum(n), 0) from (select count(*) as n from registry group by id having count(*) > 1)) as duplicate_ids
from registry
union all
select 'approved' as "column", count(*) filter (where nullif(approved, '') is null) as blank, count(*) filter (where nullif(approved, '') is not null and approved not in ('true', 'false')) as unparsable,
    (select coalesce(sum(n), 0) from (select count(*) as n from registry group by id having count(*) > 1)) as duplicate_ids
from registry
union all
select 'last_seen' as "column", count(*) filter (where nullif(last_seen, '') is null) as blank, count(*) filter (where nullif(last_seen, '') is not null and (not regexp_full_match(last_seen, '[0-9]{4}-[0-9]{2}-[0-9]{2}') or try_strptime(last_seen, '%Y-%m-%d') is null)) as unparsable,
    (select coalesce(sum(n), 0) from (select count(*) as n from registry group by id having count(*) > 1)) as duplicate_ids
from registry
union all
select 'review_count' as "column", count(*) filter (where nullif(review_count, '') is null) as blank, count(*) filter (where nullif(review_count, '') is not null and (not regexp_full_match(review_count, '-?[0-9]+(\.0)?') or try_cast(regexp_replace(review_count, '\.0$', '') as bigint) is null)) as unparsable,
    (select coalesce(sum(n), 0) from (select count(*) as n from registry group by id having count(*) > 1)) as duplicate_ids
from registry
union all
select 'host_id' as "column", count(*) filter (where nullif(host_id, '') is null) as blank, 0 as unparsable,
    (select coalesce(sum(n), 0) from (select count(*) as n from registry group by id having count(*) > 1)) as duplicate_ids
from registry
union all
select 'host_name' as "column", count(*) filter (where nullif(host_name, '') is null) as blank, 0 as unparsable,
    (select coalesce(sum(n), 0) from (select count(*) as n from registry group by id having count(*) > 1)) as duplicate_ids
from registry
union all
select 'owner_name' as "column", count(*) filter (where nullif(owner_name, '') is null) as blank, 0 as unparsable,
    (select coalesce(sum(n), 0) from (select count(*) as n from registry group by id having count(*) > 1)) as duplicate_ids
from registry
union all
select 'count_by_host_id' as "column", count(*) filter (where nullif(count_by_host_id, '') is null) as blank, count(*) filter (where nullif(count_by_host_id, '') is not null and (not regexp_full_match(count_by_host_id, '-?[0-9]+(\.0)?') or try_cast(regexp_replace(count_by_host_id, '\.0$', '') as bigint) is null)) as unparsable,
    (select coalesce(sum(n), 0) from (select count(*) as n from registry group by id having count(*) > 1)) as duplicate_ids
from registry
union all
select 'count_by_owner_name' as "column", count(*) filter (where nullif(count_by_owner_name, '') is null) as blank, count(*) filter (where nullif(count_by_owner_name, '') is not null and (not regexp_full_match(count_by_owner_name, '-?[0-9]+(\.0)?') or try_cast(regexp_replace(count_by_owner_name, '\.0$', '') as bigint) is null)) as unparsable,
    (select coalesce(sum(n), 0) from (select count(*) as n from registry group by id having count(*) > 1)) as duplicate_ids
from registry
union all
select 'comments' as "column", count(*) filter (where nullif(comments, '') is null) as blank, 0 as unparsable,
    (select coalesce(sum(n), 0) from (select count(*) as n from registry group by id having count(*) > 1)) as duplicate_ids
from registry
