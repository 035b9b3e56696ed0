-- No shortest path passes through more kits than there are.
with recursive walks(component, kit, distance) as (
    select component, kit, 1 from kit_links
    union
    select l.component, w.kit, w.distance + 1
    from walks w
    join kit_links l on l.kit = w.component
    where w.distance < (select count(distinct kit) from kit_links)
)
select component, kit, min(distance) as distance
from walks
group by all
