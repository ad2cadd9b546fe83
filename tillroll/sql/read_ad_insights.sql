-- needs: valid_insights
SELECT shop_id, day, spend, impressions, clicks, ctr, cpc, purchase_value FROM valid_insights
