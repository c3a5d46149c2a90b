-- Host ids whose detail pages spell the host name in more than one way.
select host_id, list_sort(list(distinct host_name)) as names, count(distinct listing_id) as listings, count(distinct detail_id) as pages
from (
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
select * from parsed
) d
where host_id is not null and host_name is not null
group by 1 having count(distinct host_name) >= 2
