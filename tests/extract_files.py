"""Small synthetic CSV extracts in the source systems' file layout."""

from pathlib import Path

FILES = {
    "source_crm/cust_info_1.csv": (
        "header\r\n1,K1, Ana ,Lo,S,,2020-01-01\r\n2,K2,Bo,Li,M,M,2020-01-01\r\n"
    ),
    "source_crm/prd_info_1.csv": (
        "header\n1,AB-CD-P1,Tent,5,M ,2020-01-01,\n2,AB-CD-P1,Tent,6,M ,2021-01-01,\n"
    ),
    "source_crm/sales_details_1.csv": (
        "header\nSO1,p1,1,20230105,20230107,20230110,,2, +10 \n\nSO9,cut\n"
    ),
    "source_crm/sales_details_2.csv": "header\r\nSO2,P7,3,20240105,0,20240110,7,1,7",
    "source_erp/CUST_AZ12_1.csv": "CID,BDATE,GEN\nNASK1,1980-05-01,Female\n",
    "source_erp/LOC_A101_1.csv": "\N{BYTE ORDER MARK}CID,CNTRY\nK-1,DE\n",
    "source_erp/px_cat_g1v2_1.csv": "ID,CAT,SUBCAT,FLAG\nAB_CD,Shelter,Tents,No",
    "source_erp/loc_a101_empty.csv": "",
    "source_erp/loc_a101_1.csv.bak": "CID,CNTRY\nK-1,US\n",
}


def write_files(directory: Path, files: dict[str, str] = FILES) -> str:
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)
