WITH latest AS (
  SELECT f.Id, f.Pct_Change, f.PrevisaoProxima
  FROM cost_fact f JOIN (SELECT Id, max(UsageDate) AS m FROM cost_fact GROUP BY Id) x ON f.Id = x.Id AND f.UsageDate = x.m
)
SELECT d.ResourceName AS resourcename, d.StatusRecourse AS statusrecourse, l.Pct_Change AS pct_change,
       d.TendenciaCusto AS tendenciacusto, l.PrevisaoProxima AS previsaoproxima
FROM resource_dim d LEFT JOIN latest l ON d.Id = l.Id
