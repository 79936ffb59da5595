-- uses: unfit_values
SELECT * FROM unfit_values
