-- uses: card_originations
SELECT * FROM card_originations
