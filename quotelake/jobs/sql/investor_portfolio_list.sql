SELECT b.investor_id, b.portfolio_id, p.name, p.cumulative
FROM (SELECT DISTINCT investor_id, portfolio_id FROM investor_portfolios WHERE investor_id = 'Inv3') b
JOIN portfolios p ON p.portfolio_id = b.portfolio_id
WHERE EXISTS (SELECT 1 FROM investors i WHERE i.investor_id = b.investor_id)
