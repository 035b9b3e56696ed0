with pedidos as (
    select * from pedidos where data_venda::date between date '2024-02-01' and date '2025-11-30'
),
movcaixa as (
    select * from movcaixa where data_hora::date between date '2024-02-01' and date '2025-11-30'
)
select * from {report_cells}
