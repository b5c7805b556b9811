-- uses: depth_monthly
SELECT * FROM depth_monthly WHERE product <> 'seller_line'
