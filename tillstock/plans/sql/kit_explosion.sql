with recursive circular as (
    select kit
    from kit_where_used
    where component in (select kit from kit_where_used where kit = component)
),
paths(kit, node, quantity, depth) as (
    select kit, component, quantity, 1 from kit_links where kit not in (select kit from circular)
    union all
    select p.kit, l.component, p.quantity * l.quantity, p.depth + 1
    from paths p
    join kit_links l on l.kit = p.node
)
select kit, node as leaf, sum(quantity) as quantity, max(depth) as depth
from paths
where node not in (select kit from kit_links)
group by all
