-- The four survey tables as one.
SELECT *, 'corn_area' AS source, 'corn' AS crop, 'area' AS metric FROM corn_area
UNION ALL SELECT *, 'corn_yield', 'corn', 'yield' FROM corn_yield
UNION ALL SELECT *, 'soy_area', 'soybeans', 'area' FROM soy_area
UNION ALL SELECT *, 'soy_yield', 'soybeans', 'yield' FROM soy_yield
