-- The segments that each product counts under.
SELECT DISTINCT macro_product AS product, segment
FROM campaign_map, unnest([macro_product, 'Consolidated_Core', 'Consolidated_All']) AS s(segment)
WHERE product <> 'Manual'
    AND (segment <> 'Consolidated_Core'
        OR product IN ('Core_Product_A', 'Core_Product_B', 'Core_Product_C'))
